"""Card losses, outliers, drift and corrected probabilities against SQL or direct computation."""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.operators.drift import stability_index
from fraudscope.operators.outliers import mahalanobis
from fraudscope.operators.profile import exact_quantiles
from fraudscope.plans import balanced_model, feed, profiling, reports
from fraudscope.schema import MODEL_FEATURES, V_COLUMNS
from fraudscope.session import work_path
from fraudscope.sources.tables import card_txns
from tests.conftest import assert_same


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_card_losses_match_sql(spark, scale, odd_dir, mid_dir):
    folder = odd_dir if scale == "odd" else mid_dir
    assert_same(reports.card_fraud_losses(spark, folder), reports.CARD_FRAUD_LOSSES_SQL, folder)


def test_outlier_distances_match_numpy(spark, mid_dir):
    rows = card_txns(spark, mid_dir).select("txn_id", *V_COLUMNS).toPandas().drop_duplicates("txn_id")
    x = rows[V_COLUMNS].to_numpy(dtype=float)
    complete = np.isfinite(x).all(axis=1)
    centred = x[complete] - x[complete].mean(axis=0)
    squares = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(centred.T)), centred)
    got = {r.txn_id: r.distance for r in profiling.unlabelled_outliers(spark, mid_dir).collect()}
    ids = rows["txn_id"].to_numpy()
    assert len(got) == len(ids) and 0 < (~complete).sum()
    assert all(got[i] is None for i in ids[~complete])
    assert np.allclose([got[i] for i in ids[complete]], np.sqrt(squares), rtol=1e-8)
    assert math.isclose(sum(d * d for d in got.values() if d is not None), 28 * (complete.sum() - 1), rel_tol=1e-9)


def test_outliers_without_an_inverse_or_with_infinite_values(spark):
    rows = [(i, float(i % 7), float(i * i % 11)) for i in range(40)]
    odd = [(90, None, 1.0), (91, math.nan, 1.0), (92, math.inf, 1.0), (3, 3.0, 9.0)]
    df = spark.createDataFrame(rows + odd, "txn_id bigint, a double, b double")
    got = {r.txn_id: r.distance for r in mahalanobis(df, ["a", "b"]).collect()}
    assert len(got) == 43 and {i for i, d in got.items() if d is None} == {90, 91, 92}
    scaled = mahalanobis(df.select("txn_id", F.expr("a * -1e6 + 5").alias("a"), "b"), ["a", "b"]).collect()
    assert all(r.distance is None or math.isclose(r.distance, got[r.txn_id], rel_tol=1e-9) for r in scaled)
    for singular in (df.withColumn("b", F.col("a") * 2), df.withColumn("b", F.lit(1.0)), df.limit(0), df.limit(2)):
        assert all(r.distance is None for r in mahalanobis(singular, ["a", "b"]).collect())


def _drift(known: list, new: list) -> tuple[int, int, float]:
    """Stability index of two lists of values by its definition; None and NaN are missing."""
    def present(values):
        return sorted(v for v in values if v is not None and not math.isnan(v))

    old = present(known)
    edges = [old[(k * len(old) + 9) // 10 - 1] for k in range(1, 10)] if old else []

    def shares(values):
        counts = [0] * 11
        for v in present(values):
            counts[bisect_left(edges, v)] += 1
        counts[10] = len(values) - len(present(values))
        return [max(c / len(values), 0.0001) for c in counts]

    psi = sum((q - p) * math.log(q / p) for p, q in zip(shares(known), shares(new), strict=True))
    return len(known) - len(old), len(new) - len(present(new)), psi


def test_drift_matches_its_definition(spark, mid_dir):
    known = card_txns(spark, mid_dir).dropDuplicates(["txn_id"])
    new = feed.first_records(
        feed.feed.accepted_records(feed.feed.classify(feed.feed_lines(spark, mid_dir)))
    )
    known, new = (feed.with_hour(df).select(*MODEL_FEATURES).collect() for df in (known, new))
    got = {r.feature: r for r in feed.feed_drift_report(spark, mid_dir).collect()}
    assert set(got) == set(MODEL_FEATURES)
    for i, name in enumerate(MODEL_FEATURES):
        missing_known, missing_new, psi = _drift([r[i] for r in known], [r[i] for r in new])
        row = got[name]
        assert (row.n_known, row.n_new) == (len(known), len(new))
        assert (row.missing_known, row.missing_new) == (missing_known, missing_new)
        assert math.isclose(row.psi, psi, rel_tol=1e-9, abs_tol=1e-12)


def test_drift_of_empty_and_missing_values(spark):
    some = spark.createDataFrame([(1.0, None), (2.0, None), (2.0, None)], "a double, b double")
    rows = {r.feature: r for r in stability_index(some, some.limit(0), ["a", "b"]).collect()}
    assert rows["a"].psi is None and rows["b"].missing_known == 3 and rows["a"].n_new == 0
    rows = {r.feature: r for r in stability_index(some.limit(0), some.limit(0), ["a", "b"]).collect()}
    assert len(rows) == 2 and rows["a"].n_known == 0 and rows["a"].psi is None
    assert all(r.psi == 0 for r in stability_index(some, some, ["a", "b"]).collect())


def test_tenths_are_stored_values(spark):
    df = spark.range(1, 31).select((F.col("id") * 1.5).alias("x"))
    row = exact_quantiles(df, ["x"], [k / 10 for k in range(1, 10)], interpolate=False).first()
    assert list(row[2:]) == [3 * k * 1.5 for k in range(1, 10)]


def test_corrected_probabilities_fit_the_fraud_rate(spark, mid_dir):
    rows = sorted(balanced_model.calibrated_fraud_probability(spark, mid_dir).collect())
    assert [r.band for r in rows] == list(range(1, 11))
    later = card_txns(spark, mid_dir).filter("Time >= 86400").dropDuplicates(["txn_id"])
    complete = balanced_model.feat.complete_rows(later)
    assert sum(r.n_txns for r in rows) == complete.count()
    assert sum(r.n_fraud for r in rows) == complete.filter("Class = 1").count()
    for r in rows:
        if r.n_txns:
            assert (r.band - 1) / 10 <= r.mean_corrected <= r.band / 10
            assert r.mean_corrected <= r.mean_uncorrected
        else:
            assert r.mean_corrected is None and r.fraud_rate is None
    saved = spark.read.parquet(work_path(spark, balanced_model.CALIBRATED_SCORES_PATH))
    assert saved.count() == sum(r.n_txns for r in rows)
