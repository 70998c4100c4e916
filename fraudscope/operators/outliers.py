"""Distance of every row from the centre of all rows, in units of their joint spread."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import cut_lineage


def _products(columns: Sequence[str], mean: np.ndarray, spread: np.ndarray):
    """Per task, the sums of products of every two standardised columns."""
    i, j = np.tril_indices(len(columns))

    def run(batches):
        total = np.zeros((len(columns), len(columns)))
        for pdf in batches:
            z = (pdf[list(columns)].to_numpy(dtype=float) - mean) / spread
            total += z.T @ z
        yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    return run


def _whitening(complete: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Centre, and the matrix that turns differences from it into uncorrelated values of variance 1.

    None if the covariance matrix has no inverse.
    """
    stats = complete.agg(
        F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.stddev_samp(c) for c in columns]
    ).first()
    n, k = stats[0], len(columns)
    if n <= k:
        return None
    mean, spread = np.array(stats[1 : k + 1]), np.array(stats[k + 1 :])
    if not (np.isfinite(mean).all() and np.isfinite(spread).all() and (spread > 0).all()):
        return None
    partial = complete.mapInPandas(_products(columns, mean, spread), "i int, j int, total double")
    correlation = np.zeros((k, k))
    for i, j, total in partial.groupBy("i", "j").agg(F.sum("total")).collect():
        correlation[i, j] = correlation[j, i] = total / (n - 1)
    if np.linalg.matrix_rank(correlation, hermitian=True) < k:
        return None
    return mean, np.linalg.inv(np.linalg.cholesky(correlation)) / spread


def mahalanobis(df: DataFrame, columns: Sequence[str], key: str = "txn_id") -> DataFrame:
    """``key`` and ``distance``: the Mahalanobis distance of each row from the mean of all rows.

    Rows that share a key are copies and count once. Rows with a missing or infinite value get
    NULL and don't count for mean and covariance; all rows get NULL if the covariance matrix has no
    inverse. Columns are standardised first, so their units don't matter. Tasks send only one sum
    per pair of columns.
    """
    values = [F.col(c).cast("double").alias(c) for c in columns]
    rows = cut_lineage(df.select(key, *values).dropDuplicates([key]))
    finite = F.lit(True)
    for c in columns:
        finite = finite & F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    found = _whitening(rows.filter(finite).select(*columns), columns)
    if found is None:
        return rows.select(key, F.lit(None).cast("double").alias("distance"))
    mean, whiten = found

    @F.pandas_udf("double")
    def distance(*parts: pd.Series) -> pd.Series:
        x = np.column_stack([p.to_numpy(dtype=float) for p in parts]) - mean
        return pd.Series(np.sqrt(((x @ whiten.T) ** 2).sum(axis=1)))

    return rows.select(key, F.when(finite, distance(*columns)).alias("distance"))
