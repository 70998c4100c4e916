"""Connected components of links between rows, without a task that sees a whole component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import cut_lineage


def _pointed_down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller end, each once and none to itself."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("a").alias("end")).agg(F.min("b").alias("least"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its component's smallest id, of all ends of ``links`` (``a, b``).

    Ids may be of any type that has an order. Ends are moved step by step to the smallest
    neighbour of their neighbours (large star) and of themselves (small star) until all links
    of a component point at its smallest id, in a number of rounds that grows with the
    logarithm of its size. Minima are combined before each shuffle, and the joins are plain
    ones, in which Spark splits the rows of a frequent end.
    """
    links = cut_lineage(_pointed_down(links))
    state = _state(links)
    while state[0]:
        lower = _smallest(links)
        links = cut_lineage(_pointed_down(
            links.join(lower, links["b"] == lower["end"], "left").select("a", F.coalesce("least", "b").alias("b"))
        ))
        least = _smallest(links)
        links = cut_lineage(_pointed_down(
            links.join(least, links["a"] == least["end"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("end", "least"))
        ))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
