"""How far the values of new rows have moved from those of known rows, per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import clean
from fraudscope.operators.profile import exact_quantiles

# Shares of a bin are raised to this before their logarithm is taken.
LEAST_SHARE = 0.0001
PARTS = 10


def stability_index(known: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Population stability index of every column between ``known`` and ``new`` rows.

    Bins end at the exact tenths of the known present values; missing values (NULL, NaN) form a
    bin of their own. Every column has a row; ``psi`` is NULL if either side has no rows. Known rows
    are read several times, so pass a saved table.
    """
    tenths = [k / PARTS for k in range(1, PARTS)]
    edges = {r[0]: r[2:] for r in exact_quantiles(known, columns, tenths, interpolate=False).collect()}

    def bin_of(column: str) -> Column:
        value, place = clean(column).cast("double"), F.lit(1)
        for edge in edges[column]:
            if edge is not None:
                place = place + (value > edge).cast("int")
        return F.when(value.isNull(), PARTS + 1).otherwise(place)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        bins = F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in columns])
        return rows.select(F.inline(bins)).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias(name))

    both = counted(known, "known").join(counted(new, "new"), ["feature", "bin"], "full").fillna(0, ["known", "new"])
    feature = Window.partitionBy("feature")
    cells = both.withColumns({"n_known": F.sum("known").over(feature), "n_new": F.sum("new").over(feature)})
    p, q = (F.greatest(F.try_divide(x, f"n_{x}"), F.lit(LEAST_SHARE)) for x in ("known", "new"))
    missing = F.col("bin") == PARTS + 1
    measured = cells.groupBy("feature").agg(
        F.first("n_known").alias("n_known"),
        F.first("n_new").alias("n_new"),
        F.sum(F.when(missing, F.col("known")).otherwise(0)).alias("missing_known"),
        F.sum(F.when(missing, F.col("new")).otherwise(0)).alias("missing_new"),
        F.sum((q - p) * F.log(q / p)).alias("psi"),
    )
    counts = ["n_known", "n_new", "missing_known", "missing_new"]
    every = known.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return every.join(measured, "feature", "left").fillna(0, counts).select(
        "feature", *counts, F.when((F.col("n_known") > 0) & (F.col("n_new") > 0), F.col("psi")).alias("psi")
    )
