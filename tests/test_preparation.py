"""Sampling, splits, folds and features agree with DuckDB and keep their size laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import features as feat
from fraudscope.operators import sampling
from fraudscope.plans import preparation as p
from fraudscope.session import work_path
from tests.conftest import assert_same

CASES = [
    (p.undersample, p.UNDERSAMPLE_SQL),
    (p.stratified_sample, p.STRATIFIED_SAMPLE_SQL),
    (p.exact_split, p.EXACT_SPLIT_SQL),
    (p.random_split, p.RANDOM_SPLIT_SQL),
    (p.kfold_assign, p.KFOLD_ASSIGN_SQL),
    (p.stratified_kfold_assign, p.STRATIFIED_KFOLD_ASSIGN_SQL),
    (p.balance_report, p.BALANCE_REPORT_SQL),
    (p.standardize_amount_hour, p.STANDARDIZE_AMOUNT_HOUR_SQL),
    (p.feature_matrix, p.FEATURE_MATRIX_SQL),
    (p.vector_groups, p.VECTOR_GROUPS_SQL),
    (p.scale_vector, p.SCALE_VECTOR_SQL),
    (p.assemble_features, p.ASSEMBLE_FEATURES_SQL),
    (p.card_velocity_features, p.CARD_VELOCITY_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_preparation_matches_sql(spark, query, sql, scale, odd_dir, mid_dir):
    folder = odd_dir if scale == "odd" else mid_dir
    assert_same(query(spark, folder), sql, folder)


def _keys(df):
    return sorted(r.txn_id for r in df.select("txn_id").collect())


def test_sampling_ignores_partitioning(spark):
    base = spark.range(0, 5000).select(
        F.col("id").alias("txn_id"), (F.col("id") % 37 == 0).cast("int").alias("Class")
    )
    shuffled = base.repartition(13, F.rand(7))
    for op in [sampling.undersample, sampling.stratified_sample]:
        assert _keys(op(base)) == _keys(op(shuffled))
    a = sampling.exact_split(base).filter("split = 'train'")
    b = sampling.exact_split(shuffled).filter("split = 'train'")
    assert _keys(a) == _keys(b) and a.count() == 3500


def test_undersample_is_exactly_balanced(spark):
    base = spark.range(0, 3000).select(
        F.col("id").alias("txn_id"), (F.col("id") % 23 == 0).cast("int").alias("Class")
    )
    out = sampling.class_counts(sampling.undersample(base))
    assert out[0] == out[1] == sampling.class_counts(base)[1]


def test_rank_is_exact_with_many_buckets(spark):
    from fraudscope.operators.ordered import uniform_rank
    from fraudscope.functions.columns import keyed_uniform

    base = spark.range(0, 2000).select(F.col("id").alias("txn_id"), (F.col("id") % 2).alias("g"))
    ranked = uniform_rank(base, keyed_uniform("txn_id", "x"), "txn_id", by=["g"], rows_per_bucket=37)
    for g in (0, 1):
        ranks = sorted(r.rank for r in ranked.filter(F.col("g") == g).collect())
        assert ranks == list(range(1, 1001))


def test_folds_sizes(spark):
    base = spark.range(0, 1003).select(
        F.col("id").alias("txn_id"), (F.col("id") % 7 == 0).cast("int").alias("Class")
    )
    sizes = [r["count"] for r in sampling.kfold_assign(base).groupBy("fold").count().collect()]
    assert sorted(sizes) == [200, 200, 201, 201, 201]
    strat = sampling.stratified_kfold_assign(base, 10)
    per = {(r.Class, r.fold): r["count"] for r in strat.groupBy("Class", "fold").count().collect()}
    assert per[(1, 3)] == 15 and per[(1, 4)] == 14 and sum(v for (c, _), v in per.items() if c == 1) == 144


def test_index_categoricals_ascending(spark):
    rows = [(i, [float(-5 + (i % 3) * 5), float(i), float((i % 2) * 10)]) for i in range(40)]
    df = spark.createDataFrame(rows, "txn_id long, features array<double>")
    out = feat.index_categoricals(df).orderBy("txn_id").collect()
    assert out[0].categorical_slots == [0, 2]
    assert out[0].indexed_features == [0.0, 0.0, 0.0]
    assert out[1].indexed_features == [1.0, 1.0, 1.0]
    assert out[2].indexed_features == [2.0, 2.0, 0.0]


def test_standardize_fixture(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, k double")
    fit = feat.fit_standard(df, ["x", "k"])
    first = feat.standardize(df, fit).orderBy("x").first()
    assert first.x_scaled == pytest.approx(-0.848528, abs=1e-6) and first.k_scaled == 0.0
    unit = feat.fit_unit_scale(df, ["x", "k"])
    row = df.select(feat.scaled_pair(unit).alias("s")).orderBy("s").first()
    assert row.s[0] == pytest.approx(0.244949, abs=1e-6) and row.s[1] == 0.0


def test_feature_matrix_reports_left_out_rows(spark, odd_dir):
    kept = p.feature_matrix(spark, odd_dir).count()
    report = spark.read.parquet(work_path(spark, p.LEFT_OUT_PATH)).first()
    assert report.n_left_out > 0 and report.n_rows == kept + report.n_left_out


def test_distinct_sampling_equals_sampling_without_copies(spark):
    rows = spark.range(6000).selectExpr("id div 3 AS txn_id", "int(id div 3 % 19 = 0) AS Class")
    for op in (sampling.undersample, sampling.stratified_sample):
        assert _keys(op(rows, distinct=True)) == _keys(op(rows.distinct()))


def test_undersample_keeps_all_when_positives_prevail(spark):
    rows = spark.range(100).selectExpr("id AS txn_id", "int(id > 20) AS Class")
    assert sampling.undersample(rows).count() == 100
    assert sampling.undersample(rows.filter("Class = 0")).count() == 0
    assert sampling.undersample(rows.limit(0)).count() == 0
