"""Column expressions for the derived transaction attributes.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
NaN is turned into NULL before any arithmetic, because casting NaN to an integer raises
and ``NaN > x`` is true in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Upper edges and labels of the eight right-closed report bins; the last bin is open above.
AMOUNT_BIN_EDGES: list[float] = [10.0, 50.0, 100.0, 200.0, 300.0, 400.0, 500.0]
AMOUNT_BIN_LABELS: list[str] = [
    "<10", "10 - 50", "50 - 100", "100 - 200", "200 - 300", "300 - 400", "400 - 500", ">500",
]

# Edges of the seven bounded analysis intervals (lo, hi].
AMOUNT_CUT_EDGES: list[float] = [-0.1, 10.0, 50.0, 100.0, 200.0, 300.0, 400.0, 3000.0]


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: ColumnLike) -> Column:
    """The value with NaN replaced by NULL."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_present(c: ColumnLike) -> Column:
    """True when the value is neither NULL nor NaN (never NULL itself)."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c), F.lit(False))


def all_present(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_present(name)
    return cond


def any_missing(columns: Sequence[str]) -> Column:
    return ~all_present(columns)


def hour_of_day(time: ColumnLike = "Time") -> Column:
    """Clock hour 0..23 of elapsed seconds: floor(t / 3600) mod 24, non-negative modulo."""
    t = clean(time)
    return F.pmod(F.floor(t / SECONDS_PER_HOUR), F.lit(24)).cast("int")


def day_number(time: ColumnLike = "Time") -> Column:
    """1-based day of the window: floor(t / 86400) + 1."""
    t = clean(time)
    return (F.floor(t / SECONDS_PER_DAY) + 1).cast("int")


def day_label(time: ColumnLike = "Time") -> Column:
    """'Day 1', 'Day 2', ... numbered in time order."""
    return F.concat(F.lit("Day "), day_number(time).cast("string"))


def legacy_day_label(time: ColumnLike = "Time") -> Column:
    """The original scripts' swapped two-day label: 'Day 2' for the first 24 hours."""
    t = clean(time)
    hours = F.floor(t / SECONDS_PER_HOUR)
    return F.when(hours.isNull(), F.lit(None).cast("string")).when(
        hours <= 23, F.lit("Day 2")
    ).otherwise(F.lit("Day 1"))


def amount_bin(
    amount: ColumnLike = "Amount",
    edges: Sequence[float] = AMOUNT_BIN_EDGES,
    labels: Sequence[str] = AMOUNT_BIN_LABELS,
) -> Column:
    """Right-closed report bin of an amount; NULL or NaN gives NULL.

    ``labels[0]`` takes everything up to and including ``edges[0]`` (negatives included),
    ``labels[i]`` takes (edges[i-1], edges[i]], and the last label everything above.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("amount_bin needs one more label than edges")
    a = clean(amount)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(a <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def interval_index(amount: ColumnLike, bands: Sequence[tuple[int, str, float | None, float | None]]):
    """Ordinal and label of the (lo, hi] band holding the amount, or NULL for neither.

    ``bands`` are (ordinal, label, lo, hi) tuples; a NULL edge is unbounded.
    Returns a pair of Columns (ordinal, label).
    """
    a = clean(amount)
    ordinal = F.when(a.isNull(), F.lit(None).cast("int"))
    label = F.when(a.isNull(), F.lit(None).cast("string"))
    for ordn, lab, lo, hi in sorted(bands):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (a > F.lit(float(lo)))
        if hi is not None:
            cond = cond & (a <= F.lit(float(hi)))
        ordinal = ordinal.when(cond, F.lit(int(ordn)))
        label = label.when(cond, F.lit(lab))
    return ordinal, label


def cut_label(lo: float, hi: float) -> str:
    """Interval label in the analysis style, such as '(10.0, 50.0]'."""
    return f"({float(lo)!r}, {float(hi)!r}]"



def keyed_uniform(key: ColumnLike, purpose: str, seed: int = 1234) -> Column:
    """Deterministic pseudo-random number in [0, 1) from a row key.

    The first 8 hex digits of md5('<purpose>:<seed>:<key>') divided by 2**32. It depends
    only on the key, so samples, splits and folds do not change with partitioning or row
    order, and recomputing a lost partition gives the same rows.
    """
    text = F.concat(F.lit(f"{purpose}:{seed}:"), _col(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(float(2**32))
