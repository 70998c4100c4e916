"""Pairwise-complete Pearson correlation per group.

One pass over the rows: each task computes, for every group it sees and every ordered
pair of features, the count, sums, sums of squares, cross-products and extremes over the
rows where both values are present (matrix products in numpy on Arrow batches). Spark
then sums those small partial tables per (group, pair). Values are shifted by the
group's column means first, which keeps the sums well conditioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.columns import clean

MAX_GROUPS = 10_000

_STATS_SCHEMA = T.StructType(
    [
        T.StructField("group", T.LongType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("n", T.DoubleType()),
        T.StructField("sx", T.DoubleType()),
        T.StructField("sy", T.DoubleType()),
        T.StructField("sxx", T.DoubleType()),
        T.StructField("syy", T.DoubleType()),
        T.StructField("sxy", T.DoubleType()),
        T.StructField("min_x", T.DoubleType()),
        T.StructField("max_x", T.DoubleType()),
        T.StructField("min_y", T.DoubleType()),
        T.StructField("max_y", T.DoubleType()),
    ]
)


def _pair_stats(features: Sequence[str], shifts: dict[int, np.ndarray]):
    k = len(features)
    ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
    ii, jj = ii.ravel(), jj.ravel()

    def run(batches):
        acc: dict[int, list[np.ndarray]] = {}
        for pdf in batches:
            for group, sub in pdf.groupby("_group", sort=False):
                g = int(group)
                x = sub[list(features)].to_numpy(dtype=float, na_value=np.nan) - shifts[g]
                present = ~np.isnan(x)
                m = present.astype(float)
                x0 = np.where(present, x, 0.0)
                big = np.where(present, x, np.inf)
                small = np.where(present, x, -np.inf)
                # Extremes of x_i over rows where x_j is also present.
                min_x = np.full((k, k), np.inf)
                max_x = np.full((k, k), -np.inf)
                for j in range(k):
                    rows = present[:, j]
                    if rows.any():
                        min_x[:, j] = big[rows].min(axis=0)
                        max_x[:, j] = small[rows].max(axis=0)
                parts = [m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0, min_x, max_x]
                if g not in acc:
                    acc[g] = parts
                else:
                    old = acc[g]
                    acc[g] = [
                        old[0] + parts[0], old[1] + parts[1], old[2] + parts[2], old[3] + parts[3],
                        np.minimum(old[4], parts[4]), np.maximum(old[5], parts[5]),
                    ]
        for g, (n, sx, sxx, sxy, mn, mx) in acc.items():
            shift = shifts[g]
            yield pd.DataFrame(
                {
                    "group": np.full(k * k, g, dtype=np.int64),
                    "i": ii.astype(np.int32),
                    "j": jj.astype(np.int32),
                    "n": n[ii, jj],
                    "sx": sx[ii, jj],
                    "sy": sx[jj, ii],
                    "sxx": sxx[ii, jj],
                    "syy": sxx[jj, ii],
                    "sxy": sxy[ii, jj],
                    "min_x": mn[ii, jj] + shift[ii],
                    "max_x": mx[ii, jj] + shift[ii],
                    "min_y": mn[jj, ii] + shift[jj],
                    "max_y": mx[jj, ii] + shift[jj],
                }
            )

    return run


def pairwise_correlation(df: DataFrame, features: Sequence[str], by: str = "Class") -> DataFrame:
    """One row per (group, col_a, col_b), diagonal included: ``corr`` and ``n_pairs``.

    corr is the Pearson correlation over rows where both values are present (not NULL,
    not NaN); NULL with fewer than two such rows or when either column is constant over
    them. The group column must be integral.
    """
    values = df.select(
        F.col(by).cast("bigint").alias("_group"), *[clean(c).cast("double").alias(c) for c in features]
    ).filter(F.col("_group").isNotNull())
    mean_rows = values.groupBy("_group").agg(*[F.avg(c).alias(c) for c in features]).limit(MAX_GROUPS + 1).collect()
    if len(mean_rows) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} groups")
    shifts = {
        int(r["_group"]): np.array([0.0 if r[c] is None else float(r[c]) for c in features]) for r in mean_rows
    }
    partial = values.mapInPandas(_pair_stats(list(features), shifts), _STATS_SCHEMA)
    sums = partial.groupBy("group", "i", "j").agg(
        *[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]],
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"),
    )
    n = F.col("n")
    cov = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)
    var_x = F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n)
    var_y = F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n)
    valid = (n >= 2) & (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    raw = F.try_divide(cov, F.sqrt(F.greatest(var_x, F.lit(0.0)) * F.greatest(var_y, F.lit(0.0))))
    corr = (
        F.when(~valid, F.lit(None).cast("double"))
        .when(F.col("i") == F.col("j"), F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw)))
    )
    names = F.array(*[F.lit(c) for c in features])
    return sums.select(
        F.col("group").alias(by),
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("j") + 1).alias("col_b"),
        corr.alias("corr"),
        n.cast("bigint").alias("n_pairs"),
    )
