"""Exact ranks and running totals without a window over a whole group.

A window partitioned only by class (or not partitioned at all) sends nearly every row
to one task. These helpers split the ordering into ranges first, total each range on a
small table, turn the totals into offsets, and run the window inside each range only.
The result is exact whatever the range edges are, and every task holds a bounded share
of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import cut_lineage

# Saved tables of at most this many rows and bytes are broadcast; larger ones are shuffle-joined.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20

# Target number of rows per range when ranking by a uniform key.
ROWS_PER_BUCKET = 2_000_000


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def is_small(saved: DataFrame) -> bool:
    """Whether a saved table may be broadcast: its rows and the bytes of their values are counted."""
    width = F.lit(16 * len(saved.columns))
    for field in saved.schema:
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            width += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif kind in ("array", "map"):
            width += 16 * F.coalesce(F.size(field.name), F.lit(0))
    rows, size = saved.agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    return rows <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES


def join_saved(big: DataFrame, saved: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join a saved table back onto the rows: by broadcast if it is small, else by a shuffle."""
    return big.join(F.broadcast(saved) if is_small(saved) else saved, on if isinstance(on, str) else list(on), how)


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Save a small per-range table, so that it is computed once, and join it back onto the rows."""
    return join_saved(big, cut_lineage(small), keys)


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    num_partitions: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same ``by`` group whose
    ``order_col`` comes at or before this row's (ascending, or descending if asked).

    The rows must be unique in (``by``, ``order_col``); aggregate ties first, which also
    collapses values that hold a large share of the rows. NULL order values sort first
    (last when descending) as in Spark's default ordering.
    """
    by = list(by)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    parts = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(parts, *[F.col(b) for b in by], order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Both the totals and the window must see identical range ids, so materialise them once.
    ranged = cut_lineage(ranged)
    totals = ranged.groupBy("_range", *by).agg(
        *[F.sum(F.col(v)).alias(f"_total_{v}") for v in value_cols]
    )
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *by,
        *[F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_offset_{v}") for v in value_cols],
    )
    joined = join_small(ranged, offsets, ["_range", *by])
    within = (
        Window.partitionBy("_range", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    out = joined
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.sum(F.col(v)).over(within) + F.col(f"_offset_{v}"))
    return out.drop("_range", *[f"_offset_{v}" for v in value_cols])


def uniform_rank(
    df: DataFrame,
    u: Column | str,
    key: str,
    by: Sequence[str] = (),
    out: str = "rank",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """1-based rank within each ``by`` group, ordered by a uniform [0, 1) value ``u``
    and then by ``key``.

    Because ``u`` is uniform, ``floor(u * B)`` splits each group into ranges of about
    equal size without sampling; ``B`` grows with the largest group.
    """
    by = list(by)
    u_col = F.col(u) if isinstance(u, str) else u
    # Counted and ranked below, so the rows are computed once.
    staged = cut_lineage(df.withColumn("_u", u_col))
    largest = staged.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    buckets = max(1, math.ceil(largest / rows_per_bucket))
    staged = staged.withColumn("_bucket", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)))
    sizes = staged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = join_small(staged, offsets, [*by, "_bucket"])
    within = Window.partitionBy(*by, "_bucket").orderBy(F.col("_u"), F.col(key))
    return joined.withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("bigint")).drop(
        "_u", "_bucket", "_offset"
    )
