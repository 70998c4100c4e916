"""Weighted against undersampled classes, and how well scores rank rare positives."""

from __future__ import annotations

import math
import random

from fraudscope.operators.metrics import auc_value, ranking_quality
from fraudscope.plans import balanced_model
from fraudscope.session import work_path
from fraudscope.sources.tables import card_txns


def _average_precision(rows: list[tuple[float, float]]) -> float:
    """By its definition: alerts are all rows at or above each distinct score in turn."""
    positives = sum(y for _, y in rows)
    total, known = 0.0, 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        alerts = [y for t, y in rows if t >= s]
        recall = sum(alerts) / positives
        total += sum(alerts) / len(alerts) * (recall - known)
        known = recall
    return total


def test_ranking_quality_matches_its_definition(spark):
    rng = random.Random(3)
    rows = [(float(rng.randrange(12)), float(rng.random() < 0.2)) for _ in range(150)]
    df = spark.createDataFrame(rows, "score double, label double")
    got = ranking_quality(df).first()
    assert math.isclose(got.average_precision, _average_precision(rows), rel_tol=1e-12)
    assert math.isclose(got.auc, auc_value(df), rel_tol=1e-12)
    for lacking in (df.filter("label = 1"), df.filter("label = 0"), df.limit(0)):
        assert tuple(ranking_quality(lacking).first()) == (None, None)


def test_both_models_are_judged_on_the_same_transactions(spark, mid_dir):
    under, weighted = balanced_model.class_weighted_model(spark, mid_dir).collect()
    assert (under.model, weighted.model) == ("undersampled", "weighted")
    rows = balanced_model.model_rows(card_txns(spark, mid_dir))
    n = rows.count()
    assert weighted.n_fit == n * 7 // 10 and weighted.n_test == under.n_test == n - n * 7 // 10
    assert weighted.test_fraud_share == under.test_fraud_share
    n_fraud = rows.filter("Class = 1").count()
    assert under.n_fit == 2 * (n_fraud - round(under.test_fraud_share * under.n_test))
    for row in (under, weighted):
        assert 0.8 <= row.auc <= 1 and under.test_fraud_share < row.average_precision <= 1
        path = work_path(spark, f"{balanced_model.CLASS_WEIGHTED_PATH}/{row.model}")
        assert set(balanced_model.load_logistic(spark, path).weights) == set(balanced_model.TERMS)
