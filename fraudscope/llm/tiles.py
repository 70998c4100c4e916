"""Comparing all rows of a group with each other in tasks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.ordered import BROADCAST_ROWS
from fraudscope.session import cut_lineage


def limited(big: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Joins a saved table: by broadcast if its rows are few, else by a shuffle."""
    return big.join(F.broadcast(few) if few.count() <= BROADCAST_ROWS else few, on, how)


def tiled(rows: DataFrame, key: str, row_id: str, block_rows: int) -> DataFrame:
    """Deals each group's rows into blocks, and a copy of each row to every pair of blocks it is in.

    Rows of equal ``key``, ``x`` and ``y`` make a tile of at most about two blocks. Every two
    rows of a group meet in exactly one tile; in tiles with ``x <> y`` only rows of different
    ``block`` are to be compared.
    """
    large = cut_lineage(rows.groupBy(key).agg(F.ceil(F.count("*") / block_rows).alias("blocks")).filter("blocks > 1"))
    return (
        limited(rows, large, key, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
        .drop("blocks", "other")
    )


def to_compare(tile: pa.Table) -> np.ndarray:
    """Which pairs of a tile's rows are its own to compare, each pair once."""
    pairs = np.triu(np.ones((tile.num_rows, tile.num_rows), bool), 1)
    if tile["x"][0].as_py() != tile["y"][0].as_py():
        block = tile["block"].to_numpy()
        pairs &= block[:, None] != block
    return pairs


def first_reached(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix can reach."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(linked)).min(1, initial=len(linked)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
