"""Table profiles: layout, missing values, summaries and quantiles.

Each summary is a single aggregate over the table (one pass, partial aggregation on the
map side), returned in long form with one row per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.columns import clean, is_present
from fraudscope.operators.ordered import running_totals

_FLOATING = (T.DoubleType, T.FloatType)

# Share of the rows by which the approximate quantiles that lead to exact ones may be off.
RANK_ERROR = 0.0005


def _long(df_one_row: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one wide row with columns ``<field>__<i>`` into one row per name."""
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("name"),
            *[F.col(f"{f}__{i}").alias(f) for f in fields],
        )
        for i, name in enumerate(names)
    ]
    return df_one_row.select(F.inline(F.array(*structs)))


def column_info(df: DataFrame) -> DataFrame:
    """Position (1-based), name, lower-case Spark SQL type and non-NULL count of each column.

    NaN counts as present here.
    """
    fields = df.schema.fields
    wide = df.agg(*[F.count(F.col(f.name)).alias(f"non_null__{i}") for i, f in enumerate(fields)])
    wide = wide.select(
        "*", *[F.lit(f.dataType.simpleString()).alias(f"data_type__{i}") for i, f in enumerate(fields)]
    )
    out = _long(wide, [f.name for f in fields], ["data_type", "non_null"])
    return out.select(
        F.col("position").cast("int"), "name", "data_type", F.col("non_null").cast("bigint")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; NaN counts as missing in floating columns."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, _FLOATING) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"missing__{i}"))
    out = _long(df.agg(*aggs), [f.name for f in fields], ["missing"])
    return out.select("name", F.col("missing").cast("bigint"))


def table_shape(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Row count, column count and number of distinct keys."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.countDistinct(F.col(key)).cast("bigint").alias("n_distinct_txn"),
    )


def _near(probabilities: Sequence[float], rank_error: float) -> list[float]:
    """A lower and an upper probability for each, between whose approximate quantiles the exact one lies."""
    return [p for q in probabilities for p in (max(0.0, q - 3 * rank_error), min(1.0, q + 3 * rank_error))]


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), around: Sequence[float] = ()
) -> DataFrame:
    """Count, mean, sample stddev, min and max of present values (NULL and NaN ignored).

    With ``by``, one row per group and column. stddev is NULL below two values; every
    statistic is NULL with no values. With ``around``, a column ``near`` holds approximate
    quantiles around these probabilities, which spare ``exact_quantiles`` a pass.
    """
    aggs = []
    for i, name in enumerate(columns):
        x = clean(name).cast("double")
        aggs += [
            F.count(x).alias(f"count__{i}"),
            F.avg(x).alias(f"mean__{i}"),
            F.stddev_samp(x).alias(f"stddev__{i}"),
            F.min(x).alias(f"min__{i}"),
            F.max(x).alias(f"max__{i}"),
        ]
        if around:
            aggs.append(F.percentile_approx(x, _near(around, RANK_ERROR), math.ceil(1 / RANK_ERROR)).alias(f"near__{i}"))
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("name"),
            F.col(f"count__{i}").cast("bigint").alias("count"),
            F.col(f"mean__{i}").alias("mean"),
            F.col(f"stddev__{i}").alias("stddev"),
            F.col(f"min__{i}").alias("min"),
            F.col(f"max__{i}").alias("max"),
            *([F.col(f"near__{i}").alias("near")] if around else []),
        )
        for i, name in enumerate(columns)
    ]
    return wide.select(*by, F.inline(F.array(*structs)))


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) with a present value: ``keep`` columns, ``name`` and ``value``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("name"), clean(c).cast("double").alias("value")) for c in columns]
    )
    return (
        df.select(*keep, F.inline(pairs))
        .filter(F.col("value").isNotNull())
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    rank_error: float = RANK_ERROR,
    interpolate: bool = True,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Exact quantiles of present values, linearly interpolated or not, one row per column.

    For sorted values x[0..n-1] the quantile q is x[f] + (h - f)(x[f+1] - x[f]) with
    h = q (n - 1) and f = floor(h); without interpolation it is the smallest value with at least
    q n values at or below it. Approximate quantiles first give a narrow span of values
    around each; then all values are counted, but only those inside a span one by one, so that
    little is shuffled and ranked. Columns of few values are ranked whole. Output columns: ``name``, ``count``
    and ``q0``, ``q1``, ... in the order of ``probabilities``. A saved ``summary`` of the same rows and
    columns, from ``describe`` around the same probabilities, gives the approximate quantiles.
    """
    values = [clean(c).cast("double") for c in columns]
    if summary is not None:
        rank_error = RANK_ERROR
    near, accuracy = _near(probabilities, rank_error), math.ceil(1 / rank_error)

    def place(q: float, n: int) -> float:
        if interpolate:
            return q * (n - 1)
        return max(0, math.ceil(Fraction(q).limit_denominator(1_000_000) * n) - 1)

    if summary is None:
        guess = df.agg(*[F.struct(F.count(x), F.percentile_approx(x, near, accuracy)) for x in values]).first()
    else:
        known = {r[0]: r[1:] for r in summary.select("name", "count", "near").collect()}
        guess = [known[c] for c in columns]
    counted = [n for n, _ in guess]

    def ends(k: int, unknown: float) -> Column:
        """The k-th approximate quantile of the row's column, or ``unknown`` if it bounds nothing."""
        return F.get(
            F.lit([marks[k] if n >= accuracy and 0 < near[k] < 1 else unknown for n, marks in guess]), "i"
        )

    # Values with the same number of span ends below them lie in the same spans, or in the same gap.
    part, inside = F.lit(0), F.lit(False)
    for j in range(len(probabilities)):
        low, high = ends(2 * j, -math.inf), ends(2 * j + 1, math.inf)
        part += (F.col("x") >= low).cast("int") + (F.col("x") > high).cast("int")
        inside |= F.col("x").between(low, high)
    wanted = []
    for i, n in enumerate(counted):
        for j, q in enumerate(probabilities if n else ()):
            rank = math.floor(place(q, n))
            wanted += [(i, j, 0, rank), (i, j, 1, min(rank + 1, n - 1))]
    found = {}
    if wanted:
        cells = df.select(F.posexplode(F.array(*values)).alias("i", "x")).filter(F.col("x").isNotNull())
        counts = cells.groupBy("i", part.alias("part"), F.when(inside, F.col("x")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        ranked = running_totals(counts.select("i", F.struct("part", "value").alias("at"), "n"), "at", ["n"], by=["i"])
        wanted = df.sparkSession.createDataFrame(wanted, "i int, j int, end int, rank bigint")
        located = ranked.join(F.broadcast(wanted), "i").filter(
            (F.col("cum_n") - F.col("n") <= F.col("rank")) & (F.col("rank") < F.col("cum_n"))
        )
        found = {(r.i, r.j, r.end): r.value for r in located.select("i", "j", "end", "at.value").collect()}
        if None in found.values():
            return exact_quantiles(df, columns, probabilities, 4 * rank_error, interpolate)
    rows = []
    for i, (name, n) in enumerate(zip(columns, counted, strict=True)):
        row = []
        for j, q in enumerate(probabilities if n else ()):
            h = place(q, n)
            row.append(found[i, j, 0] + (h - math.floor(h)) * (found[i, j, 1] - found[i, j, 0]))
        rows.append((name, n, *(row or [None] * len(probabilities))))
    quantiles = ", ".join(f"q{j} double" for j in range(len(probabilities)))
    return df.sparkSession.createDataFrame(rows, f"name string, count bigint, {quantiles}")


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    relative_error: float = 0.001,
) -> DataFrame:
    """Quantiles with a bounded rank error, in bounded memory (Greenwald-Khanna summaries).

    Each reported value is one of the column's present values whose rank is within
    ``relative_error * count`` of the requested one. Output: ``name``, ``count``, ``q0``...
    """
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    aggs = []
    for i, name in enumerate(columns):
        x = clean(name).cast("double")
        aggs += [
            F.count(x).alias(f"count__{i}"),
            F.percentile_approx(x, list(probabilities), accuracy).alias(f"qs__{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("name"),
            F.col(f"count__{i}").cast("bigint").alias("count"),
            *[F.col(f"qs__{i}")[j].alias(f"q{j}") for j in range(len(probabilities))],
        )
        for i, name in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*structs)))
