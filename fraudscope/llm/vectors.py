"""Reading embedding columns: which vectors take part, samples for fitting, numpy views."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows with an id and a finite vector that isn't zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .filter("vec_id is not null and embedding is not null")
        .filter(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    )


def vector_sample(vectors: DataFrame, rows: int, seed: int = 0) -> np.ndarray:
    """About ``rows`` vectors, all if there are no more, chosen by a hash of their id.

    Only vectors of the most frequent length are returned.
    """
    total = vectors.count()
    chosen = vectors if total <= rows else vectors.filter(
        F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 30)) < int((1 << 30) * rows / total)
    )
    found = [r[0] for r in chosen.orderBy("vec_id").select("embedding").collect()]
    if not found:
        return np.zeros((0, 1))
    lengths, counts = np.unique([len(x) for x in found], return_counts=True)
    return np.array([x for x in found if len(x) == lengths[counts.argmax()]])


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """An Arrow list column without nulls as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
