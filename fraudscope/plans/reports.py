"""First-stage reports over the enriched transactions: counts, shares, bins and cross-tabs.

Every function takes a SparkSession and the folder holding the tables and returns a
DataFrame. The constants ending in ``_SQL`` state the same results in DuckDB SQL over
the tables registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import (
    amount_bin,
    day_label,
    day_number,
    hour_of_day,
    is_present,
    legacy_day_label,
)
from fraudscope.operators.aggregates import (
    class_share,
    count_by,
    hour_day_crosstab,
    pivot_cells,
    rate_by,
    stacked_segments,
)
from fraudscope.operators.enrich import enrich
from fraudscope.operators.losses import card_losses
from fraudscope.plans.sql_fragments import AMOUNT, AMOUNT_BIN, DAY, HOUR, present
from fraudscope.sources.tables import amount_bands, band_columns, card_txns

# Name under which the enriched rows are exposed to SQL.
FRAUD_VIEW = "fraud"

DEFAULT_WINDOW_START = "2026-03-02 00:00:00"


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich(card_txns(spark, tables_dir))


def register_fraud_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose the enriched transactions to SQL as the view ``fraud``."""
    df = enriched(spark, tables_dir)
    df.createOrReplaceTempView(FRAUD_VIEW)
    return df


# --- derived columns -------------------------------------------------------------------

def hour_of_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock hour of every delivered row."""
    return card_txns(spark, tables_dir).select("txn_id", "Time", hour_of_day("Time").alias("Hour"))


HOUR_OF_DAY_SQL = f"SELECT txn_id, Time, {HOUR} AS Hour FROM card_txns"


def day_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of the window in time order, and the original swapped two-day label."""
    return card_txns(spark, tables_dir).select(
        "txn_id", "Time", day_label("Time").alias("Day"), legacy_day_label("Time").alias("legacy_day")
    )


DAY_LABEL_SQL = f"""SELECT txn_id, Time, 'Day ' || CAST({DAY} AS VARCHAR) AS Day,
    CASE WHEN floor(Time / 3600) <= 23 THEN 'Day 2' ELSE 'Day 1' END AS legacy_day
FROM card_txns"""


def amount_bin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report amount bin of every delivered row."""
    return card_txns(spark, tables_dir).select("txn_id", "Amount", amount_bin("Amount").alias("AmountBin"))


AMOUNT_BIN_SQL = f"SELECT txn_id, Amount, {AMOUNT_BIN} AS AmountBin FROM card_txns"


def amount_cut_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded analysis interval of every delivered row, from the amount_cut bands."""
    ordinal, label = band_columns(amount_bands(spark, tables_dir), "amount_cut")
    return card_txns(spark, tables_dir).select(
        "txn_id", "Amount", ordinal.alias("cut_ordinal"), label.alias("cut_label")
    )


AMOUNT_CUT_SQL = f"""SELECT t.txn_id, t.Amount, b.ordinal AS cut_ordinal, b.label AS cut_label
FROM card_txns t LEFT JOIN amount_bands b
  ON b.scheme = 'amount_cut' AND {present('t.Amount')}
 AND (b.lo IS NULL OR t.Amount > b.lo) AND (b.hi IS NULL OR t.Amount <= b.hi)"""


# --- counts ----------------------------------------------------------------------------

def class_hour_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class and hour of day, ordered by class then hour, answered in SQL."""
    register_fraud_view(spark, tables_dir)
    return spark.sql(
        f"SELECT Class, Hour, count(1) AS volume FROM {FRAUD_VIEW} "
        "GROUP BY Class, Hour ORDER BY Class, Hour"
    )


CLASS_HOUR_VOLUME_SQL = f"""SELECT Class, {HOUR} AS Hour, CAST(count(*) AS BIGINT) AS volume
FROM card_txns GROUP BY 1, 2 ORDER BY 1, 2"""


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class, ordered by class."""
    return count_by(card_txns(spark, tables_dir), ["Class"]).orderBy("Class")


CLASS_COUNTS_SQL = "SELECT Class, CAST(count(*) AS BIGINT) AS count FROM card_txns GROUP BY 1 ORDER BY 1"


def class_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's fraction of all rows and its percentage to two decimals."""
    return class_share(card_txns(spark, tables_dir)).orderBy("Class")


CLASS_SHARE_SQL = """SELECT Class, CAST(n AS BIGINT) AS count, n / sum(n) OVER () AS fraction,
    CAST(round(CAST(n AS DECIMAL(38, 0)) * 100 / sum(n) OVER (), 2) AS DECIMAL(5, 2)) AS percent
FROM (SELECT Class, count(*) AS n FROM card_txns WHERE Class IS NOT NULL GROUP BY 1) ORDER BY 1"""


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour of day, days merged, in hour order."""
    return count_by(enriched(spark, tables_dir), ["Hour"]).orderBy("Hour")


HOURLY_COUNTS_SQL = f"SELECT {HOUR} AS Hour, CAST(count(*) AS BIGINT) AS count FROM card_txns GROUP BY 1 ORDER BY 1"


def amount_bin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per report bin, largest first; missing amounts form a NULL bin."""
    return count_by(enriched(spark, tables_dir), ["AmountBin"]).orderBy(
        F.desc("count"), F.asc_nulls_first("AmountBin")
    )


AMOUNT_BIN_COUNTS_SQL = f"""SELECT {AMOUNT_BIN} AS AmountBin, CAST(count(*) AS BIGINT) AS count
FROM card_txns GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"""


def fraud_amount_bin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rows per report bin, smallest first, answered in SQL; bins without fraud are absent."""
    register_fraud_view(spark, tables_dir)
    return spark.sql(
        f"SELECT AmountBin, count(1) AS volume FROM {FRAUD_VIEW} WHERE Class = 1 "
        "GROUP BY AmountBin ORDER BY volume, AmountBin"
    )


FRAUD_AMOUNT_BIN_COUNTS_SQL = f"""SELECT {AMOUNT_BIN} AS AmountBin, CAST(count(*) AS BIGINT) AS volume
FROM card_txns WHERE Class = 1 GROUP BY 1 ORDER BY 2, 1 NULLS FIRST"""


def class_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by class counts: one row per hour, a column per class; absent cells are NULL."""
    cells = count_by(enriched(spark, tables_dir), ["Hour", "Class"])
    return pivot_cells(cells, "Hour", "Class", [0, 1], "count", ["normal", "fraud"]).orderBy("Hour")


CLASS_HOUR_PIVOT_SQL = f"""SELECT Hour,
    CAST(max(CASE WHEN Class = 0 THEN n END) AS BIGINT) AS normal,
    CAST(max(CASE WHEN Class = 1 THEN n END) AS BIGINT) AS fraud
FROM (SELECT {HOUR} AS Hour, Class, count(*) AS n FROM card_txns GROUP BY 1, 2)
GROUP BY 1 ORDER BY 1"""


def hourly_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share of rows per hour of day, in hour order."""
    return rate_by(enriched(spark, tables_dir), ["Hour"], F.col("Class") == 1).orderBy("Hour")


HOURLY_FRAUD_RATE_SQL = f"""SELECT {HOUR} AS Hour, CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS fraud,
    count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate
FROM card_txns GROUP BY 1 ORDER BY 1"""


def amount_bin_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share of rows per report bin."""
    return rate_by(enriched(spark, tables_dir), ["AmountBin"], F.col("Class") == 1).orderBy(
        F.asc_nulls_first("AmountBin")
    )


AMOUNT_BIN_FRAUD_RATE_SQL = f"""SELECT {AMOUNT_BIN} AS AmountBin, CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS fraud,
    count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate
FROM card_txns GROUP BY 1"""


# --- hour-by-day cross-tabs -------------------------------------------------------------

def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_number("Time"))


def hour_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present amounts per hour (rows) and day (columns)."""
    return hour_day_crosstab(_with_day(enriched(spark, tables_dir)), "count").orderBy("Hour")


def hour_day_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total amount per hour (rows) and day (columns)."""
    return hour_day_crosstab(_with_day(enriched(spark, tables_dir)), "sum").orderBy("Hour")


def fraud_hour_day_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present fraud amounts per hour and day."""
    fraud = _with_day(enriched(spark, tables_dir)).filter(F.col("Class") == 1)
    return hour_day_crosstab(fraud, "count").orderBy("Hour")


def fraud_hour_day_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fraud amount per hour and day."""
    fraud = _with_day(enriched(spark, tables_dir)).filter(F.col("Class") == 1)
    return hour_day_crosstab(fraud, "sum").orderBy("Hour")


def _crosstab_sql(cell: str, where: str = "") -> str:
    return f"""WITH cells AS (
    SELECT {HOUR} AS Hour, {DAY} AS day, {cell} AS v FROM card_txns
    WHERE {DAY} BETWEEN 1 AND 3 {where} GROUP BY 1, 2)
SELECT Hour, max(CASE WHEN day = 1 THEN v END) AS day_1, max(CASE WHEN day = 2 THEN v END) AS day_2,
    max(CASE WHEN day = 3 THEN v END) AS day_3
FROM cells GROUP BY 1 ORDER BY 1"""


_COUNT_CELL = f"CAST(count(*) FILTER (WHERE {present('Amount')}) AS BIGINT)"
_SUM_CELL = f"CAST(coalesce(sum(CAST({AMOUNT} AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2))"

HOUR_DAY_COUNT_SQL = _crosstab_sql(_COUNT_CELL)
HOUR_DAY_AMOUNT_SQL = _crosstab_sql(_SUM_CELL)
FRAUD_HOUR_DAY_COUNT_SQL = _crosstab_sql(_COUNT_CELL, "AND Class = 1")
FRAUD_HOUR_DAY_AMOUNT_SQL = _crosstab_sql(_SUM_CELL, "AND Class = 1")


def stacked_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom and top of each day's segment in a stacked hour-by-day bar of present amounts."""
    cells = _with_day(enriched(spark, tables_dir)).groupBy("Hour", "day").agg(
        F.count_if(is_present("Amount")).cast("bigint").alias("value")
    )
    return stacked_segments(cells, "Hour", "day", "value").select(
        "Hour", "day", "value", "bottom", "top"
    ).orderBy("Hour", "day")


STACKED_TOTALS_SQL = f"""WITH cells AS (
    SELECT {HOUR} AS Hour, {DAY} AS day, CAST(count(*) FILTER (WHERE {present('Amount')}) AS BIGINT) AS value
    FROM card_txns GROUP BY 1, 2)
SELECT Hour, day, value,
    CAST(coalesce(sum(value) OVER (PARTITION BY Hour ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bottom,
    CAST(sum(value) OVER (PARTITION BY Hour ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS top
FROM cells ORDER BY 1, 2"""


def fraud_cut_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rows per bounded amount interval, every interval shown, in interval order."""
    bands = amount_bands(spark, tables_dir).filter(F.col("scheme") == "amount_cut")
    ordinal, _ = band_columns(bands, "amount_cut")
    counts = (
        card_txns(spark, tables_dir)
        .filter(F.col("Class") == 1)
        .select(ordinal.alias("cut_ordinal"))
        .filter(F.col("cut_ordinal").isNotNull())
        .groupBy("cut_ordinal")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    intervals = bands.select(F.col("ordinal").alias("cut_ordinal"), F.col("label").alias("cut_label"))
    return (
        intervals.join(counts, on="cut_ordinal", how="left")
        .select("cut_ordinal", "cut_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("cut_ordinal")
    )


FRAUD_CUT_COUNTS_SQL = f"""SELECT b.ordinal AS cut_ordinal, b.label AS cut_label,
    CAST(count(t.txn_id) AS BIGINT) AS count
FROM amount_bands b LEFT JOIN card_txns t
  ON t.Class = 1 AND {present('t.Amount')}
 AND (b.lo IS NULL OR t.Amount > b.lo) AND (b.hi IS NULL OR t.Amount <= b.hi)
WHERE b.scheme = 'amount_cut' GROUP BY 1, 2 ORDER BY 1"""


def late_arrival_report(
    spark: SparkSession, tables_dir: str, window_start: str = DEFAULT_WINDOW_START, late_after: float = 3600.0
) -> DataFrame:
    """How late records arrive after their event time, per event day and hour.

    Event time is ``window_start`` (UTC) plus ``Time`` seconds; delay is arrival minus
    event time in seconds with microsecond precision.
    """
    start_micros = F.unix_micros(F.to_timestamp(F.lit(window_start + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX"))
    df = enriched(spark, tables_dir).withColumn("day", day_number("Time")).withColumn(
        "delay", (F.unix_micros("received_at") - start_micros) / F.lit(1e6) - F.col("Time")
    )
    return df.groupBy("day", "Hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("delay") > late_after).cast("bigint").alias("late_rows"),
        F.max("delay").alias("max_delay"),
    ).select(
        "day", "Hour", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay"
    ).orderBy("day", "Hour")


LATE_ARRIVAL_REPORT_SQL = f"""WITH d AS (
    SELECT {DAY} AS day, {HOUR} AS Hour,
        (epoch_us(received_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 1e6 - Time AS delay
    FROM card_txns)
SELECT day, Hour, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_rows,
    count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share, max(delay) AS max_delay
FROM d GROUP BY 1, 2 ORDER BY 1, 2"""


def card_fraud_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fraud took from each card, and how much a block at its first fraud would have saved."""
    return card_losses(card_txns(spark, tables_dir))


CARD_FRAUD_LOSSES_SQL = f"""WITH t AS (
    SELECT DISTINCT ON (txn_id) txn_id, card_id, Time, Class, CAST(coalesce({AMOUNT}, 0) AS DECIMAL(18, 2)) AS a
    FROM card_txns),
f AS (SELECT card_id, min(Time) AS first_fraud_time FROM t WHERE Class = 1 GROUP BY card_id)
SELECT card_id, first_fraud_time, count(*) FILTER (WHERE Class = 1) AS n_fraud,
    CAST(sum(CASE WHEN Class = 1 THEN a ELSE 0 END) AS DECIMAL(18, 2)) AS fraud_amount,
    count(*) FILTER (WHERE Class = 1 AND Time > first_fraud_time) AS later_fraud,
    CAST(sum(CASE WHEN Class = 1 AND Time > first_fraud_time THEN a ELSE 0 END) AS DECIMAL(18, 2)) AS later_fraud_amount,
    count(*) FILTER (WHERE Class = 0 AND Time > first_fraud_time) AS later_normal
FROM t JOIN f USING (card_id) GROUP BY card_id, first_fraud_time"""
