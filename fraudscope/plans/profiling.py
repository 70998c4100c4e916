"""Profiles of the raw transactions: layout, missing values, summaries, previews, correlation.

Each function takes a SparkSession and the folder holding the tables. The ``_SQL``
constants state the same results in DuckDB SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import hour_of_day
from fraudscope.operators import profile
from fraudscope.operators.correlation import pairwise_correlation
from fraudscope.operators.outliers import mahalanobis
from fraudscope.plans.sql_fragments import HOUR, clean, is_nan
from fraudscope.schema import NUMERIC_COLUMNS, PROFILE_FEATURES, TXN_COLUMNS, V_COLUMNS
from fraudscope.session import cut_lineage
from fraudscope.sources.tables import card_txns, stored_txns

QUARTILES = (0.25, 0.5, 0.75)


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and present-value count of every stored column."""
    return profile.column_info(stored_txns(spark, tables_dir)).orderBy("position")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per stored column, NaN counted as missing in double columns."""
    return profile.null_counts(stored_txns(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and distinct transactions of the raw table."""
    return profile.table_shape(stored_txns(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column."""
    return profile.describe(card_txns(spark, tables_dir), NUMERIC_COLUMNS)


def _with_quartiles(base: DataFrame, quart: DataFrame, keys: list[str]) -> DataFrame:
    q = quart.select(*keys, F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    return base.join(q, on=keys, how="left")


def describe_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe_columns plus exact interpolated quartiles of every numeric column."""
    df = card_txns(spark, tables_dir)
    base = cut_lineage(profile.describe(df, NUMERIC_COLUMNS, around=QUARTILES))
    quart = profile.exact_quantiles(df, NUMERIC_COLUMNS, QUARTILES, summary=base)
    return _with_quartiles(base, quart, ["name"]).select(
        "name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def fraud_amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary with exact quartiles of Amount over fraud rows."""
    fraud = card_txns(spark, tables_dir).filter(F.col("Class") == 1)
    base = profile.describe(fraud, ["Amount"])
    quart = profile.exact_quantiles(fraud, ["Amount"], QUARTILES)
    return _with_quartiles(base, quart, ["name"]).select(
        "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def approx_describe_quartiles(
    spark: SparkSession, tables_dir: str, relative_error: float = 0.001
) -> DataFrame:
    """Quartiles of every numeric column within a bounded rank error, in bounded memory."""
    q = profile.approx_quantiles(card_txns(spark, tables_dir), NUMERIC_COLUMNS, QUARTILES, relative_error)
    return q.select("name", "count", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))


def class_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class count, mean, sample stddev, min and max of every profiled feature."""
    df = card_txns(spark, tables_dir).withColumn("Hour", hour_of_day("Time"))
    return profile.describe(df, PROFILE_FEATURES, by=["Class"]).orderBy("Class", "name")


def class_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of the profiled features within each class."""
    df = card_txns(spark, tables_dir).withColumn("Hour", hour_of_day("Time"))
    out = pairwise_correlation(df, PROFILE_FEATURES, by="Class")
    return out.select(F.col("Class").cast("int"), "col_a", "col_b", "corr", "n_pairs")


def unlabelled_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each transaction's V values are, for review before fraud labels arrive."""
    return mahalanobis(card_txns(spark, tables_dir), V_COLUMNS)


def first_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest txn_id, ascending; copies are separate rows."""
    return card_txns(spark, tables_dir).orderBy("txn_id").limit(n)


def last_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n rows with the largest txn_id, returned in ascending order."""
    return card_txns(spark, tables_dir).orderBy(F.desc("txn_id")).limit(n).orderBy("txn_id")


def transpose_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n rows by txn_id turned on their side: one row per column, one value
    column per previewed row, every value as a double (timestamps as epoch seconds)."""
    df = card_txns(spark, tables_dir)
    head = df.orderBy("txn_id").limit(n).withColumn(
        "_row", F.row_number().over(Window.orderBy("txn_id"))
    )

    def as_double(field):
        if field.dataType.typeName() == "timestamp":
            return F.unix_micros(F.col(field.name)) / F.lit(1e6)
        return F.col(field.name).cast("double")

    cells = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("name"), as_double(f).alias("value"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    long = head.select("_row", F.inline(cells))
    names = [f"value_{k}" for k in range(1, n + 1)]
    wide = long.groupBy("position", "name").pivot("_row", list(range(1, n + 1))).agg(F.first("value"))
    for k, name in zip(range(1, n + 1), names):
        wide = wide.withColumnRenamed(str(k), name)
    return wide.select(F.col("position").cast("int"), "name", *names).orderBy("position")


# --- reference SQL ----------------------------------------------------------------------

def _per_column(select: str, columns: list[str], source: str = "card_txns", where: str = "") -> str:
    parts = []
    for c in columns:
        x = clean(f"CAST({c} AS DOUBLE)")
        parts.append(select.format(name=c, x="x") + f" FROM (SELECT {x} AS x FROM {source} {where})")
    return "\nUNION ALL\n".join(parts)


_DESCRIBE = ("SELECT '{name}' AS name, CAST(count({x}) AS BIGINT) AS count, avg({x}) AS mean, "
             "stddev_samp({x}) AS stddev, min({x}) AS min, max({x}) AS max")
_QUARTILES = ("SELECT '{name}' AS name, CAST(count({x}) AS BIGINT) AS count, avg({x}) AS mean, "
              "stddev_samp({x}) AS stddev, min({x}) AS min, quantile_cont({x}, 0.25) AS p25, "
              "quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, max({x}) AS max")

DESCRIBE_COLUMNS_SQL = _per_column(_DESCRIBE, NUMERIC_COLUMNS)
DESCRIBE_QUARTILES_SQL = _per_column(_QUARTILES, NUMERIC_COLUMNS)

FRAUD_AMOUNT_SUMMARY_SQL = f"""SELECT CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT {clean('Amount')} AS x FROM card_txns WHERE Class = 1)"""

_TYPES = {"txn_id": "bigint", "card_id": "bigint", "Class": "int", "received_at": "timestamp"}

COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS name, '{_TYPES.get(c, 'double')}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null FROM card_txns"
    for i, c in enumerate(TXN_COLUMNS)
) + "\nORDER BY position"

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + ("" if c in _TYPES else f" OR {is_nan(c)}")
    + ") AS BIGINT) AS missing FROM card_txns"
    for c in TXN_COLUMNS
)

TABLE_SHAPE_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST({len(TXN_COLUMNS)} AS INTEGER) AS n_columns,
    CAST(count(DISTINCT txn_id) AS BIGINT) AS n_distinct_txn FROM card_txns"""

_PROFILE_SOURCE = f"(SELECT *, CAST({HOUR} AS DOUBLE) AS Hour FROM card_txns)"

CLASS_FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT Class, '{c}' AS name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, "
    f"min(x) AS min, max(x) AS max FROM (SELECT Class, {clean(f'CAST({c} AS DOUBLE)')} AS x FROM {_PROFILE_SOURCE}) GROUP BY Class"
    for c in PROFILE_FEATURES
)

_FEATURE_LIST = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in PROFILE_FEATURES)

CLASS_CORRELATION_SQL = f"""WITH base AS (
    SELECT row_number() OVER () AS rid, Class, {_FEATURE_LIST} FROM {_PROFILE_SOURCE}),
long AS (
    SELECT rid, Class, name, value FROM (UNPIVOT base ON {', '.join(PROFILE_FEATURES)} INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT {is_nan('value')}),
pairs AS (
    SELECT a.Class, a.name AS col_a, b.name AS col_b, a.value AS x, b.value AS y
    FROM long a JOIN long b ON a.rid = b.rid)
SELECT Class, col_a, col_b,
    CASE WHEN count(*) < 2 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
         WHEN col_a = col_b THEN 1.0 ELSE corr(x, y) END AS corr,
    CAST(count(*) AS BIGINT) AS n_pairs
FROM pairs GROUP BY 1, 2, 3"""

FIRST_ROWS_SQL = "SELECT * FROM card_txns ORDER BY txn_id LIMIT 5"
LAST_ROWS_SQL = "SELECT * FROM (SELECT * FROM card_txns ORDER BY txn_id DESC LIMIT 5) ORDER BY txn_id"
