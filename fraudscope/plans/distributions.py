"""Distribution analyses of the transactions: the numbers behind the scripts' charts.

Each function takes a SparkSession and the folder holding the tables. The ``_SQL``
constants state the same results in DuckDB SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import clean, hour_of_day, is_present
from fraudscope.operators import distributions as dist
from fraudscope.plans.sql_fragments import HOUR, is_nan, present
from fraudscope.schema import V_COLUMNS
from fraudscope.sources.tables import card_txns

# Histogram bins per class: 50 for fraud, 100 for normal rows.
HISTOGRAM_BINS = {1: 50, 0: 100}


def hour_amount_distribution(spark: SparkSession, tables_dir: str, width: float = 50.0) -> DataFrame:
    """Rows, min and max amount per class, hour of day and fixed-width amount bucket."""
    df = card_txns(spark, tables_dir).filter(is_present("Amount"))
    return df.groupBy(
        "Class",
        hour_of_day("Time").alias("Hour"),
        F.floor(clean("Amount") / F.lit(float(width))).cast("bigint").alias("bucket"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.min("Amount").alias("min_amount"),
        F.max("Amount").alias("max_amount"),
    )


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histograms of V1..V28 per class over each class's own range."""
    return dist.histogram(card_txns(spark, tables_dir), V_COLUMNS, HISTOGRAM_BINS)


def feature_density(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel densities of V1..V28 per class on a 100-point grid."""
    return dist.kernel_density(card_txns(spark, tables_dir), V_COLUMNS, points=points)


def feature_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """V columns ranked by the exact KS distance between fraud and normal rows."""
    return dist.ks_distance(card_txns(spark, tables_dir), V_COLUMNS).orderBy("rank")


def approx_feature_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """V columns ranked by a KS distance read off per-class quantile summaries."""
    return dist.approx_ks_distance(card_txns(spark, tables_dir), V_COLUMNS).orderBy("rank")


# --- reference SQL ----------------------------------------------------------------------

HOUR_AMOUNT_DISTRIBUTION_SQL = f"""SELECT Class, {HOUR} AS Hour, CAST(floor(Amount / 50.0) AS BIGINT) AS bucket,
    CAST(count(*) AS BIGINT) AS count, min(Amount) AS min_amount, max(Amount) AS max_amount
FROM card_txns WHERE {present('Amount')} GROUP BY 1, 2, 3"""

_LONG = f"""long AS (
    SELECT Class, name, value FROM (UNPIVOT (SELECT Class, {', '.join(V_COLUMNS)} FROM card_txns)
        ON {', '.join(V_COLUMNS)} INTO NAME name VALUE value)
    WHERE value IS NOT NULL AND NOT {is_nan('value')})"""

FEATURE_HISTOGRAM_SQL = f"""WITH {_LONG},
stats AS (
    SELECT Class, name, count(*) AS n, min(value) AS lo, max(value) AS hi,
        CASE WHEN min(value) = max(value) THEN 1 WHEN Class = 1 THEN 50 ELSE 100 END AS k
    FROM long WHERE Class IN (0, 1) GROUP BY 1, 2),
s2 AS (SELECT *, (hi - lo) / k AS width FROM stats),
binned AS (
    SELECT l.Class, l.name, CASE WHEN s.width = 0 THEN 0
        ELSE least(CAST(floor((l.value - s.lo) / s.width) AS INTEGER), s.k - 1) END AS bin
    FROM long l JOIN s2 s USING (Class, name)),
counts AS (SELECT Class, name, bin, count(*) AS c FROM binned GROUP BY 1, 2, 3),
grid AS (SELECT Class, name, n, lo, width, CAST(unnest(range(k)) AS INTEGER) AS bin FROM s2)
SELECT g.Class, g.name, g.bin, g.lo + g.bin * g.width AS bin_lo, g.lo + g.bin * g.width + g.width AS bin_hi,
    CAST(coalesce(c.c, 0) AS BIGINT) AS count,
    CASE WHEN g.width = 0 THEN NULL ELSE coalesce(c.c, 0) / (g.n * g.width) END AS density
FROM grid g LEFT JOIN counts c USING (Class, name, bin)"""

FEATURE_DENSITY_SQL = f"""WITH {_LONG},
stats AS (
    SELECT Class, name, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
    FROM long GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
s2 AS (SELECT *, s * pow(n, -0.2) AS h FROM stats),
s3 AS (SELECT *, lo - 3 * h AS g0, ((hi + 3 * h) - (lo - 3 * h)) / 99.0 AS step FROM s2),
grid AS (SELECT Class, name, n, h, CAST(unnest(range(100)) AS INTEGER) AS point, g0, step FROM s3),
pts AS (SELECT Class, name, n, h, point, g0 + point * step AS x FROM grid)
SELECT p.Class, p.name, p.point, p.x,
    sum(exp(-((p.x - l.value) / p.h) * ((p.x - l.value) / p.h) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM pts p JOIN long l USING (Class, name)
GROUP BY p.Class, p.name, p.point, p.x, p.n, p.h"""

_POSITION = "CASE name " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(V_COLUMNS)) + " END"

FEATURE_SEPARATION_SQL = f"""WITH {_LONG},
counts AS (
    SELECT name, value, count(*) FILTER (WHERE Class = 1) AS c1, count(*) FILTER (WHERE Class = 0) AS c0
    FROM long WHERE Class IN (0, 1) GROUP BY 1, 2),
cum AS (
    SELECT name, sum(c1) OVER w AS k1, sum(c0) OVER w AS k0,
        sum(c1) OVER (PARTITION BY name) AS n1, sum(c0) OVER (PARTITION BY name) AS n0
    FROM counts WINDOW w AS (PARTITION BY name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
per AS (
    SELECT name, CASE WHEN max(n1) > 0 AND max(n0) > 0 THEN max(abs(k1 / n1 - k0 / n0)) END AS ks,
        CAST(max(n1) AS BIGINT) AS n_fraud, CAST(max(n0) AS BIGINT) AS n_normal
    FROM cum GROUP BY 1)
SELECT name, ks, n_fraud, n_normal,
    CAST(row_number() OVER (ORDER BY ks DESC NULLS LAST, {_POSITION}) AS INTEGER) AS rank
FROM per ORDER BY rank"""
