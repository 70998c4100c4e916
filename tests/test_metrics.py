"""Exact ROC and area on literal scores with ties; thinned area close to the exact one."""

from __future__ import annotations

import numpy as np
import pytest

from fraudscope.operators import metrics

TIED = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.5, 1.0), (0.3, 0.0), (0.1, 0.0)]


def test_roc_curve_with_tie(spark):
    df = spark.createDataFrame(TIED, "score double, label double")
    pts = [v for r in metrics.roc_curve(df).orderBy("point").collect() for v in (r.fpr, r.tpr)]
    expected = [0, 0, 0, 1 / 3, 1 / 3, 2 / 3, 1 / 3, 1, 2 / 3, 1, 1, 1]
    assert pts == pytest.approx(expected)


def test_roc_auc_with_tie(spark):
    df = spark.createDataFrame(TIED, "score double, label double")
    row = metrics.roc_auc(df).first()
    assert (row.n_pos, row.n_neg) == (3, 3)
    assert row.auc == pytest.approx(5 / 6)
    one_class = spark.createDataFrame([(0.2, 1.0), (0.4, 1.0)], "score double, label double")
    assert metrics.roc_auc(one_class).first().auc is None


def test_accuracy_counts(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0)], "prediction double, label double")
    row = metrics.accuracy(df).first()
    assert (row.n, row.correct) == (3, 2) and row.test_error == pytest.approx(1 / 3)
    empty = df.filter("label > 5")
    assert metrics.accuracy(empty).first().accuracy is None


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_exact_and_thinned_auc_against_brute_force(spark):
    rng = np.random.default_rng(11)
    labels = (rng.random(1500) < 0.3).astype(float)
    scores = np.round(rng.normal(labels, 1.0), 2)
    df = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())), "score double, label double").repartition(5)
    expected = _brute_auc(scores.tolist(), labels.tolist())
    assert metrics.auc_value(df) == pytest.approx(expected, abs=1e-12)
    thin = metrics.approx_roc_auc(df, max_points=50).first()
    assert abs(thin.auc - expected) <= 0.005 and thin.points <= 51
