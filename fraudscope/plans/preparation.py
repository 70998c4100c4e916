"""Sampling, splitting, fold assignment and feature preparation jobs.

Each function takes a SparkSession and the folder holding the tables and returns a
DataFrame. The ``_SQL`` constants state the same results in DuckDB SQL; the keyed hash
``u`` is computed identically there, so even the random choices can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import hour_of_day
from fraudscope.operators import features as feat
from fraudscope.operators import sampling
from fraudscope.operators.enrich import dedupe
from fraudscope.operators.velocity import prior_use
from fraudscope.plans.sql_fragments import HOUR, present
from fraudscope.schema import MODEL_FEATURES, REQUIRED_FOR_MODEL, TXN_COLUMNS, V_COLUMNS
from fraudscope.session import work_path
from fraudscope.sources.tables import card_txns

SEED = sampling.DEFAULT_SEED
LEFT_OUT_PATH = "feature_matrix/left_out"


def distinct_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe(card_txns(spark, tables_dir))


def undersample(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """All fraud rows and exactly as many normal rows, drawn without replacement."""
    return sampling.undersample(card_txns(spark, tables_dir), seed=seed).select(*TXN_COLUMNS)


def stratified_sample(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """All fraud rows and each normal row with probability n_fraud / n_normal."""
    return sampling.stratified_sample(card_txns(spark, tables_dir), seed=seed).select(*TXN_COLUMNS)


def exact_split(spark: SparkSession, tables_dir: str, train_share: float = 0.7, seed: int = SEED) -> DataFrame:
    """Exactly floor(train_share * n) distinct transactions in 'train', the rest in 'test'."""
    df = distinct_txns(spark, tables_dir).select("txn_id", "Class")
    return sampling.exact_split(df, train_share, seed=seed)


def random_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each distinct transaction to 'train' with probability 0.7, else 'test'."""
    df = distinct_txns(spark, tables_dir).select("txn_id", "Class")
    return sampling.random_split(df, (0.7, 0.3), seed=seed)


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Distinct transactions in k shuffled folds of near-equal size."""
    df = distinct_txns(spark, tables_dir).select("txn_id", "Class")
    return sampling.kfold_assign(df, k, seed=seed)


def stratified_kfold_assign(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Distinct transactions in k unshuffled folds that keep class proportions."""
    df = distinct_txns(spark, tables_dir).select("txn_id", "Class")
    return sampling.stratified_kfold_assign(df, k).select("txn_id", "Class", "fold")


def balance_report(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Class counts of the raw rows and after undersampling and stratified sampling."""
    df = card_txns(spark, tables_dir)
    stages = [
        ("raw", df),
        ("undersampled", sampling.undersample(df, seed=seed)),
        ("stratified", sampling.stratified_sample(df, seed=seed)),
    ]
    parts = [
        s.groupBy("Class").agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
            F.lit(name).alias("stage"), "Class", "count"
        )
        for name, s in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def standardize_amount_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and Hour as standard scores (population stddev) fitted on all rows."""
    df = card_txns(spark, tables_dir).withColumn("Hour", hour_of_day("Time"))
    fit = feat.fit_standard(df, ["Amount", "Hour"])
    return feat.standardize(df, fit).select("txn_id", "Amount_scaled", "Hour_scaled")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the 30 unscaled model features of every complete row.

    The numbers of all rows and of those left out for missing values are saved beside it, in
    ``<shared folder>/fraudscope/feature_matrix/left_out``.
    """
    df = card_txns(spark, tables_dir)
    feat.left_out(df).write.mode("overwrite").parquet(work_path(spark, LEFT_OUT_PATH))
    return feat.feature_matrix(df)


def card_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every transaction, how often and how heavily its card was used just before."""
    return prior_use(card_txns(spark, tables_dir))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, [Amount, Hour] and [V1..V28] of every complete row."""
    return feat.vector_groups(card_txns(spark, tables_dir))


def scale_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """[Amount, Hour] divided by their sample stddev over the complete rows, not centred."""
    rows = feat.with_model_columns(feat.complete_rows(card_txns(spark, tables_dir)))
    fit = feat.fit_unit_scale(rows)
    return rows.select("txn_id", feat.scaled_pair(fit).alias("feature1_scaled"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the 30-slot vector [Amount/s_a, Hour/s_h, V1..V28] of every complete row."""
    df = card_txns(spark, tables_dir)
    rows = feat.with_model_columns(feat.complete_rows(df))
    return feat.assembled(df, feat.fit_unit_scale(rows))


# --- reference SQL ----------------------------------------------------------------------

def u_sql(purpose: str, seed: int = SEED, key: str = "txn_id") -> str:
    """The keyed uniform value in DuckDB: first 8 hex digits of md5 over 2^32."""
    return (f"(CAST(('0x' || substr(md5('{purpose}:{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"
            " / 4294967296.0)")


_COLS = ", ".join(TXN_COLUMNS)
_DISTINCT = "(SELECT DISTINCT ON (txn_id) txn_id, Class FROM card_txns)"

UNDERSAMPLE_SQL = f"""WITH c AS (SELECT count(*) FILTER (WHERE Class = 1) AS n1, count(*) FILTER (WHERE Class = 0) AS n0 FROM card_txns),
neg AS (SELECT *, row_number() OVER (ORDER BY {u_sql('sample')}, txn_id) AS rk FROM card_txns WHERE Class = 0)
SELECT {_COLS} FROM card_txns WHERE Class = 1
UNION ALL
SELECT {_COLS} FROM neg, c WHERE rk <= least(c.n1, c.n0)"""

STRATIFIED_SAMPLE_SQL = f"""WITH c AS (SELECT count(*) FILTER (WHERE Class = 1) AS n1, count(*) FILTER (WHERE Class = 0) AS n0 FROM card_txns)
SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY txn_id) AS copy FROM card_txns), c
WHERE {u_sql('sample', key="concat_ws('#', txn_id, nullif(copy, 1))")} < CASE WHEN Class = 1 THEN 1.0 WHEN Class = 0 THEN c.n1 / c.n0 END"""

EXACT_SPLIT_SQL = f"""WITH d AS {_DISTINCT},
r AS (SELECT txn_id, Class, row_number() OVER (ORDER BY {u_sql('split')}, txn_id) AS rk, count(*) OVER () AS n FROM d)
SELECT txn_id, Class, CASE WHEN rk <= floor(0.7 * n) THEN 'train' ELSE 'test' END AS split FROM r"""

RANDOM_SPLIT_SQL = f"""SELECT txn_id, Class, CASE WHEN {u_sql('split')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM {_DISTINCT}"""

KFOLD_ASSIGN_SQL = f"""SELECT txn_id, Class, CAST((row_number() OVER (ORDER BY {u_sql('fold')}, txn_id) - 1) % 5 AS INTEGER) AS fold
FROM {_DISTINCT}"""

STRATIFIED_KFOLD_ASSIGN_SQL = f"""WITH r AS (
    SELECT txn_id, Class, row_number() OVER (PARTITION BY Class ORDER BY txn_id) - 1 AS r,
        count(*) OVER (PARTITION BY Class) AS m FROM {_DISTINCT}),
g AS (SELECT *, m // 10 AS q, m % 10 AS rem FROM r)
SELECT txn_id, Class, CAST(CASE WHEN r < rem * (q + 1) THEN r // (q + 1)
    ELSE rem + (r - rem * (q + 1)) // q END AS INTEGER) AS fold FROM g"""

BALANCE_REPORT_SQL = f"""WITH c AS (SELECT count(*) FILTER (WHERE Class = 1) AS n1, count(*) FILTER (WHERE Class = 0) AS n0 FROM card_txns)
SELECT 'raw' AS stage, Class, CAST(count(*) AS BIGINT) AS count FROM card_txns GROUP BY Class
UNION ALL
SELECT 'undersampled', Class, CAST(count(*) AS BIGINT) FROM ({UNDERSAMPLE_SQL}) GROUP BY Class
UNION ALL
SELECT 'stratified', Class, CAST(count(*) AS BIGINT) FROM ({STRATIFIED_SAMPLE_SQL}) GROUP BY Class"""

CARD_VELOCITY_FEATURES_SQL = """WITH t AS (
    SELECT DISTINCT ON (txn_id) txn_id, card_id, Time,
        CAST(CASE WHEN Amount IS NULL OR isnan(Amount) THEN 0 ELSE Amount END AS DECIMAL(18, 2)) AS a
    FROM card_txns)
SELECT txn_id, card_id, count(*) OVER hour AS prior_count_1h, count(*) OVER day AS prior_count_24h,
    CAST(coalesce(sum(a) OVER day, 0) AS DECIMAL(18, 2)) AS prior_amount_24h,
    Time - max(Time) OVER ever AS seconds_since_previous
FROM t WINDOW
    hour AS (PARTITION BY card_id ORDER BY Time RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW EXCLUDE GROUP),
    day AS (PARTITION BY card_id ORDER BY Time RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW EXCLUDE GROUP),
    ever AS (PARTITION BY card_id ORDER BY Time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)"""

_HOUR_D = f"CAST({HOUR} AS DOUBLE)"

STANDARDIZE_AMOUNT_HOUR_SQL = f"""WITH t AS (SELECT txn_id, CASE WHEN {present('Amount')} THEN Amount END AS a, {_HOUR_D} AS h FROM card_txns),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(h) AS mh, stddev_pop(h) AS sh FROM t)
SELECT txn_id,
    CASE WHEN a IS NULL THEN NULL WHEN sa = 0 OR sa IS NULL THEN 0.0 ELSE (a - ma) / sa END AS Amount_scaled,
    CASE WHEN h IS NULL THEN NULL WHEN sh = 0 OR sh IS NULL THEN 0.0 ELSE (h - mh) / sh END AS Hour_scaled
FROM t, s"""

_COMPLETE = " AND ".join(present(c) for c in REQUIRED_FOR_MODEL)
_COMPLETE_ROWS = f"(SELECT *, {_HOUR_D} AS Hour FROM card_txns WHERE {_COMPLETE})"
_V_LIST = ", ".join(V_COLUMNS)

FEATURE_MATRIX_SQL = f"""SELECT txn_id, CAST(Class AS DOUBLE) AS label, [{', '.join(MODEL_FEATURES)}] AS features
FROM {_COMPLETE_ROWS}"""

VECTOR_GROUPS_SQL = f"""SELECT txn_id, CAST(Class AS DOUBLE) AS label, [Amount, Hour] AS feature1, [{_V_LIST}] AS feature2
FROM {_COMPLETE_ROWS}"""

_UNIT = f"""WITH t AS {_COMPLETE_ROWS}, s AS (SELECT stddev_samp(Amount) AS sa, stddev_samp(Hour) AS sh FROM t)"""
_SCALED = ("CASE WHEN sa = 0 OR sa IS NULL THEN 0.0 ELSE Amount / sa END, "
           "CASE WHEN sh = 0 OR sh IS NULL THEN 0.0 ELSE Hour / sh END")

SCALE_VECTOR_SQL = f"{_UNIT} SELECT txn_id, [{_SCALED}] AS feature1_scaled FROM t, s"

ASSEMBLE_FEATURES_SQL = f"{_UNIT} SELECT txn_id, CAST(Class AS DOUBLE) AS label, [{_SCALED}, {_V_LIST}] AS features FROM t, s"
