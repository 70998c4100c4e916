"""Grouped counts, shares and cross-tabs.

Every operator aggregates first and only then applies a window or a pivot, so the
window runs over the small aggregated table and hot keys are absorbed by the partial
aggregation on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import clean, is_present


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def class_share(df: DataFrame, label: str = "Class") -> DataFrame:
    """Rows per class with their fraction of all rows and a two-decimal percentage.

    Rows with a NULL class are left out of both the numerator and the denominator.
    """
    counts = count_by(df.filter(F.col(label).isNotNull()), [label])
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        label,
        "count",
        (F.col("count") / total).alias("fraction"),
        F.round(
            F.col("count").cast("decimal(38,0)") * F.lit(100) / total.cast("decimal(38,0)"), 2
        ).cast("decimal(5,2)").alias("percent"),
    )


def rate_by(df: DataFrame, keys: Sequence[str], flag: Column) -> DataFrame:
    """Rows, flagged rows and their share per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(flag).cast("bigint").alias("fraud"),
    ).withColumn("fraud_rate", F.col("fraud") / F.col("total"))


def pivot_cells(
    cells: DataFrame, index: str, column: str, values: Sequence, value: str, names: Sequence[str]
) -> DataFrame:
    """Long (index, column, value) cells to one row per index and one column per value.

    Absent cells are NULL. ``names`` renames the pivoted columns in order.
    """
    wide = cells.groupBy(index).pivot(column, list(values)).agg(F.first(value))
    for v, n in zip(values, names):
        wide = wide.withColumnRenamed(str(v), n)
    return wide.select(index, *names)


def hour_day_crosstab(
    df: DataFrame, measure: str, days: Sequence[int] = (1, 2, 3), amount: str = "Amount"
) -> DataFrame:
    """Hour-by-day cross-tab of present amounts: their count or their exact decimal sum.

    A cell whose rows all lack an amount is 0; a cell with no rows is NULL. Rows whose
    day number is not in ``days`` are left out. Expects ``Hour`` and ``day`` columns.
    """
    kept = df.filter(F.col("day").isin(list(days)))
    if measure == "count":
        cell = F.count_if(is_present(amount)).cast("bigint")
    elif measure == "sum":
        cell = F.coalesce(
            F.sum(clean(amount).cast("decimal(18,2)")), F.lit(0).cast("decimal(18,2)")
        ).cast("decimal(18,2)")
    else:
        raise ValueError("measure must be 'count' or 'sum'")
    cells = kept.groupBy("Hour", "day").agg(cell.alias("value"))
    return pivot_cells(cells, "Hour", "day", list(days), "value", [f"day_{d}" for d in days])


def stacked_segments(cells: DataFrame, index: str, stack: str, value: str) -> DataFrame:
    """Bottom and top of each segment of a stacked bar: running totals along ``stack``
    within each ``index``, computed on the aggregated cells."""
    w = Window.partitionBy(index).orderBy(stack).rowsBetween(Window.unboundedPreceding, -1)
    bottom = F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint")
    return cells.withColumn("bottom", bottom).withColumn("top", F.col("bottom") + F.col(value))
