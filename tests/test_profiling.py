"""Profiles agree with DuckDB, and quantiles follow the interpolation rule on literal rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import profile
from fraudscope.operators.correlation import pairwise_correlation
from fraudscope.plans import profiling as p
from tests.conftest import assert_same

CASES = [
    (p.column_info, p.COLUMN_INFO_SQL, True),
    (p.null_counts, p.NULL_COUNTS_SQL, False),
    (p.table_shape, p.TABLE_SHAPE_SQL, False),
    (p.describe_columns, p.DESCRIBE_COLUMNS_SQL, False),
    (p.describe_quartiles, p.DESCRIBE_QUARTILES_SQL, False),
    (p.fraud_amount_summary, p.FRAUD_AMOUNT_SUMMARY_SQL, False),
    (p.class_feature_profile, p.CLASS_FEATURE_PROFILE_SQL, False),
    (p.class_correlation, p.CLASS_CORRELATION_SQL, False),
    (p.first_rows, p.FIRST_ROWS_SQL, True),
    (p.last_rows, p.LAST_ROWS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profile_matches_sql(spark, query, sql, ordered, scale, odd_dir, mid_dir):
    folder = odd_dir if scale == "odd" else mid_dir
    assert_same(query(spark, folder), sql, folder, ordered=ordered)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, k double")
    row = profile.exact_quantiles(df, ["x"]).first()
    assert (row.q0, row.q1, row.q2) == (1.75, 2.5, 4.75)
    one = spark.createDataFrame([(7.0,)], "x double")
    row = profile.exact_quantiles(one, ["x"]).first()
    assert (row.q0, row.q1, row.q2) == (7.0, 7.0, 7.0)


def test_quartiles_exact_across_many_ranges(spark):
    import numpy as np

    values = [float(v) for v in np.random.default_rng(3).normal(size=997)] + [1.0] * 300
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    from fraudscope.operators import ordered

    counts = df.groupBy("x").count().withColumnRenamed("count", "n")
    ranked = ordered.running_totals(counts, "x", ["n"], num_partitions=13)
    got = sorted((r.x, r.cum_n) for r in ranked.collect())
    expect_cum = 0
    for x, cum in got:
        expect_cum += values.count(x)
        assert cum == expect_cum
    q = profile.exact_quantiles(df, ["x"]).first()
    assert q.q1 == pytest.approx(float(np.quantile(values, 0.5)), abs=1e-12)
    assert q.q0 == pytest.approx(float(np.quantile(values, 0.25)), abs=1e-12)


def test_statistics_fixture(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, k double")
    d = {r.name: r for r in profile.describe(df, ["x", "k"]).collect()}
    assert d["x"].mean == 4.0
    assert d["x"].stddev == pytest.approx(4.082483, abs=1e-6)
    corr = pairwise_correlation(df.withColumn("g", F.lit(0)), ["x", "k"], by="g")
    rows = {(r.col_a, r.col_b): r.corr for r in corr.collect()}
    assert rows[("x", "k")] is None and rows[("x", "x")] == 1.0


def test_pairwise_complete_correlation(spark):
    rows = [(1.0, 2.0), (2.0, None), (3.0, 9.0), (None, 4.0), (7.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double").withColumn("g", F.lit(1))
    out = {(r.col_a, r.col_b): r for r in pairwise_correlation(df, ["a", "b"], by="g").collect()}
    assert out[("a", "b")].corr == pytest.approx(0.248548, abs=1e-6)
    assert out[("a", "b")].n_pairs == 3
    assert out[("b", "a")].corr == pytest.approx(out[("a", "b")].corr, abs=1e-15)


def test_transpose_preview(spark, odd_dir):
    out = p.transpose_preview(spark, odd_dir).collect()
    head = p.first_rows(spark, odd_dir).collect()
    assert [r.position for r in out] == list(range(1, len(head[0]) + 1))
    for r in out:
        for k, src in enumerate(head, start=1):
            value = src[r.name]
            got = r[f"value_{k}"]
            if r.name == "received_at":
                assert got == pytest.approx(value.timestamp(), abs=1e-6)
            elif value is None:
                assert got is None
            elif isinstance(value, float) and math.isnan(value):
                assert math.isnan(got)
            else:
                assert got == float(value)


def test_approx_quartiles_rank_bound(spark, mid_dir):
    from fraudscope.sources.tables import card_txns

    df = card_txns(spark, mid_dir)
    approx = {r.name: r for r in p.approx_describe_quartiles(spark, mid_dir).collect()}
    pdf = df.select("Amount", "V3").toPandas()
    for name in ["Amount", "V3"]:
        vals = sorted(v for v in pdf[name] if v is not None and not math.isnan(v))
        n = len(vals)
        for q, field in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = approx[name][field]
            assert v in vals
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n - 1


@pytest.mark.parametrize("rank_error", [0.0005, 0.02, 0.4])
def test_exact_quartiles_with_ties_and_missing_values(spark, rank_error):
    rows = spark.range(5000).selectExpr("CASE WHEN id % 7 > 0 THEN double(id * id % 401) END AS a", "double(3) AS b", "double(NULL) AS c")
    got = {r.name: tuple(r)[1:] for r in profile.exact_quantiles(rows, ["a", "b", "c"], rank_error=rank_error).collect()}
    expected = rows.selectExpr("count(a)", "percentile(a, 0.25)", "percentile(a, 0.5)", "percentile(a, 0.75)").first()
    assert got == {"a": tuple(expected), "b": (5000, 3.0, 3.0, 3.0), "c": (0, None, None, None)}


def watched(rows):
    """The rows, and a counter of how many of them were read."""
    read = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read


def test_quartiles_read_the_rows_twice(spark):
    rows = spark.range(6000).selectExpr("double(id * 7919 % 6007) AS a", "double(id % 5) AS b")
    seen, read = watched(rows)
    got = {r.name: tuple(r)[1:] for r in profile.exact_quantiles(seen, ["a", "b"]).collect()}
    for name, found in got.items():
        assert found == tuple(rows.selectExpr(f"count({name})", *[f"percentile({name}, {q})" for q in p.QUARTILES]).first())
    assert read.value == 2 * 6000


def test_quartiles_are_exact_when_the_first_guess_is_far_off(spark, monkeypatch):
    rows = spark.range(6000).selectExpr("double(id * 7919 % 6007) AS a")
    expected = tuple(rows.selectExpr("count(a)", *[f"percentile(a, {q})" for q in p.QUARTILES]).first())
    approximate = F.percentile_approx
    monkeypatch.setattr(profile.F, "percentile_approx", lambda x, near, accuracy: approximate(x, [0.01] * len(near), accuracy))
    assert tuple(profile.exact_quantiles(rows, ["a"]).first())[1:] == expected


def test_summary_with_quartiles_reads_the_rows_twice(spark, mid_dir, monkeypatch):
    rows = p.card_txns(spark, mid_dir)
    seen, read = watched(rows)
    monkeypatch.setattr(p, "card_txns", lambda *_: seen)
    assert len(p.describe_quartiles(spark, mid_dir).collect()) == len(p.NUMERIC_COLUMNS)
    assert read.value == 2 * rows.count()


def test_quartiles_from_a_summary_equal_those_without(spark):
    # b is missing in all rows, c has too few values for approximate quantiles.
    rows = spark.range(9000).selectExpr(
        "IF(id % 9 = 0, double('NaN'), double(id * 7919 % 8009)) AS a", "double(NULL) AS b", "IF(id < 50, double(id), NULL) AS c"
    )
    for some in (rows, rows.limit(0)):
        summary = profile.describe(some, ["a", "b", "c"], around=p.QUARTILES).cache()
        got = profile.exact_quantiles(some, ["a", "b", "c"], p.QUARTILES, summary=summary).collect()
        assert got == profile.exact_quantiles(some, ["a", "b", "c"], p.QUARTILES).collect()
