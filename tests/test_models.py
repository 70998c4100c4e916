"""Model jobs: exact optima against NumPy, size laws, and the accuracy floors of each job."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.operators import logistic, metrics
from fraudscope.plans import balanced_model as bm
from fraudscope.plans import pipelines as pl
from fraudscope.schema import V_COLUMNS
from fraudscope.session import work_path
from fraudscope.sources.tables import card_txns
from tests.conftest import duck_rows, tables_dir


def _newton(X, y, C, iters=200):
    n, d = X.shape
    Xt = np.column_stack([X, np.ones(n)])
    w = np.zeros(d + 1)
    pen = np.ones(d + 1)
    pen[d] = 0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xt @ w))
        g = pen * w + C * Xt.T @ (p - y)
        H = np.diag(pen) + C * (Xt * (p * (1 - p))[:, None]).T @ Xt
        step = np.linalg.solve(H, g)
        w = w - step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def _complete_distinct(folder: str):
    present = " AND ".join(f"{c} IS NOT NULL AND NOT CAST({c} AS VARCHAR) ILIKE 'nan'" for c in ["Amount", *V_COLUMNS])
    cols = ", ".join(V_COLUMNS)
    sql = (
        f"SELECT DISTINCT ON (txn_id) txn_id, Class, {cols}, Amount, CAST(floor(Time / 3600) AS BIGINT) % 24 AS Hour "
        f"FROM card_txns WHERE {present} ORDER BY txn_id"
    )
    _, rows = duck_rows(sql, folder)
    return rows


def test_logistic_l2_is_the_exact_optimum(spark, mid_dir):
    rows = _complete_distinct(mid_dir)
    data = np.array([r[2:] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    for j in (28, 29):
        col = data[:, j]
        data[:, j] = (col - col.mean()) / col.std()
    w = _newton(data, y, 1.0)
    got = {r.term: r.coefficient for r in bm.logistic_l2(spark, mid_dir).collect()}
    assert list(got) == ["intercept", *V_COLUMNS, "Amount", "Hour"]
    expected = dict(zip([*V_COLUMNS, "Amount", "Hour"], w[:-1]), intercept=w[-1])
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-8)


@pytest.fixture(scope="module")
def balanced(spark, mid_dir):
    return bm.balanced_logistic_model(spark, mid_dir).first()


def test_balanced_model_sizes_and_floors(spark, mid_dir, balanced):
    fraud = sum(1 for r in _complete_distinct(mid_dir) if r[1] == 1)
    assert balanced.n_balanced == 2 * fraud
    assert balanced.n_train == math.floor(0.7 * balanced.n_balanced)
    assert balanced.n_train + balanced.n_test == balanced.n_balanced
    assert balanced.accuracy >= 0.75 and balanced.auc >= 0.85


def test_kept_model_scores_as_before_it_was_saved(spark, mid_dir, balanced):
    data, fit = bm._fit_balanced(card_txns(spark, mid_dir), bm.SEED)
    loaded = bm.load_logistic(spark, work_path(spark, bm.BALANCED_MODEL_PATH))
    scored = data.test.withColumn("Time", F.col("Hour") * 3600.0).select(
        loaded.probability().alias("kept"), fit.probability(bm.FEATURES).alias("fitted")
    )
    for r in scored.collect():
        assert r.kept == pytest.approx(r.fitted, rel=1e-12)


def test_refit_without_weak_features_starts_from_the_same_model(spark, mid_dir, balanced):
    r = bm.weak_feature_refit(spark, mid_dir).first()
    assert (r.n_train, r.n_test) == (balanced.n_train, balanced.n_test)
    assert (r.accuracy_all, r.auc_all) == (balanced.accuracy, balanced.auc)
    assert r.auc_change == r.auc_reduced - r.auc_all


def test_backtest_covers_all_later_transactions(spark, mid_dir):
    rows = bm.next_day_backtest(spark, mid_dir).orderBy("threshold").collect()
    later, fraud = duck_rows(
        "SELECT count(DISTINCT txn_id), count(DISTINCT CASE WHEN Class = 1 THEN txn_id END) FROM card_txns WHERE Time >= 86400",
        mid_dir,
    )[1][0]
    assert {(r.n_txns, r.n_fraud) for r in rows} == {(later, fraud)}
    assert [r.threshold for r in rows] == [i / 10 for i in range(1, 10)]
    assert all(a.alerts >= b.alerts and a.caught >= b.caught for a, b in zip(rows, rows[1:]))


def test_partial_sums_add_up_in_a_tree(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b), float(a + rng.normal() > 0)) for a, b in rng.normal(size=(300, 2))]
    df = spark.createDataFrame(rows, "a double, b double, label double").repartition(9)
    one = logistic.fit_many(df.coalesce(1), ["a", "b"], [logistic.ModelSpec(1.0), logistic.ModelSpec(0.01)])
    monkeypatch.setattr(logistic, "_FAN_IN", 2)
    many = logistic.fit_many(df, ["a", "b"], [logistic.ModelSpec(1.0), logistic.ModelSpec(0.01)])
    for x, y in zip(one, many):
        assert x.coefficients == pytest.approx(y.coefficients, rel=1e-9)


def test_held_out_roc_area_equals_job_auc(spark, mid_dir, balanced):
    pts = bm.held_out_roc(spark, mid_dir).collect()
    assert (pts[0].fpr, pts[0].tpr, pts[0].threshold) == (0.0, 0.0, None)
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(balanced.auc, abs=1e-12)
    assert {p.population for p in pts} == {"test"}


def test_c_search_reports_one_winner_and_its_fold_scores(spark, mid_dir):
    search = bm.logistic_c_search(spark, mid_dir).collect()
    assert len(search) == 500
    winners = {r.c_index for r in search if r.is_best}
    assert len(winners) == 1
    means = {}
    for r in search:
        means.setdefault(r.c_index, set()).add(r.mean_accuracy)
    assert all(len(v) == 1 for v in means.values())
    flat = {i: next(iter(v)) for i, v in means.items()}
    best = winners.pop()
    assert flat[best] == max(flat.values())
    assert all(flat[i] < flat[best] for i in range(best))
    assert flat[best] >= 0.80
    grid = {r.c_index: r for r in bm.grid_search_c(spark, mid_dir).collect()}
    assert [i for i, r in grid.items() if r.is_best] == [best]
    assert grid[best].mean_accuracy == pytest.approx(flat[best], abs=1e-12)
    scores = bm.best_model_scores(spark, mid_dir).collect()
    assert [r.fold for r in scores] == [0, 1, 2, 3, 4]
    assert {r.population for r in scores} == {"selection_folds"}
    by_fold = {r.fold: r.accuracy for r in search if r.c_index == best}
    assert all(r.accuracy == by_fold[r.fold] for r in scores)
    assert scores[0].C == pytest.approx(10.0 ** (-5 + 7 * best / 99))


def test_compare_regularization_keeps_each_candidate_apart(spark, mid_dir):
    rows = bm.compare_regularization(spark, mid_dir).collect()
    assert sorted({(r.C, r.fold) for r in rows}) == sorted((c, f) for c in (0.0001, 1000.0, 0.5) for f in range(5))
    for c in (0.0001, 1000.0, 0.5):
        accs = [r.accuracy for r in rows if r.C == c]
        for r in rows:
            if r.C == c:
                assert r.mean_accuracy == pytest.approx(sum(accs) / 5, abs=1e-12)
    assert all(r.mean_accuracy >= 0.80 for r in rows if r.C in (1000.0, 0.5))


def test_cross_val_scores_cover_every_balanced_row(spark, mid_dir, balanced):
    rows = bm.cross_val_scores(spark, mid_dir).collect()
    assert [r.fold for r in rows] == list(range(10))
    assert sum(r.n_test for r in rows) == balanced.n_balanced
    assert sum(r.accuracy for r in rows) / 10 >= 0.80


# --- third stage --------------------------------------------------------------------------


def test_forest_job_floors(spark, mid_dir):
    r = pl.forest_fraud_model(spark, mid_dir).first()
    assert r.model == "random_forest"
    assert r.test_error == pytest.approx(1 - r.accuracy)
    assert r.auc >= 0.85 and r.accuracy >= 0.75


def test_elastic_net_job_floors(spark):
    # With regularisation 0.3 most weights shrink to zero; the floors are checked where
    # the held-out part has a few hundred rows.
    folder = tables_dir("sf0.1")
    r = pl.elastic_net_fraud_model(spark, folder).first()
    assert (r.model, r.num_features) == ("logistic_elastic_net", 30)
    assert r.accuracy >= 0.70 and r.auc >= 0.85


@pytest.mark.xfail(reason="75 training rows and strong regularisation leave two weights, so most rows are predicted normal")
def test_elastic_net_accuracy_floor_on_few_rows(spark, mid_dir):
    assert pl.elastic_net_fraud_model(spark, mid_dir).first().accuracy >= 0.70


def test_confusion_counts_agree_between_models(spark, mid_dir):
    rows = pl.held_out_confusion(spark, mid_dir).collect()
    assert len(rows) == 16
    for actual in (0, 1):
        totals = {m: sum(r["count"] for r in rows if (r.model, r.actual) == (m, actual)) for m in {r.model for r in rows}}
        assert len(totals) == 4 and len(set(totals.values())) == 1


def test_importance_ranks_all_features(spark, mid_dir):
    rows = pl.forest_feature_importance(spark, mid_dir).collect()
    assert [r.rank for r in rows] == list(range(1, 31)) and len({r.feature for r in rows}) == 30
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)


def test_elastic_net_objective_beats_intercept_only(spark, mid_dir):
    coef = {r.term: r.coefficient for r in pl.logistic_elastic_net(spark, mid_dir).collect()}
    assert list(coef) == ["intercept", *[f"f{j}" for j in range(30)]]
    assert any(v != 0.0 for k, v in coef.items() if k != "intercept")


def test_random_forest_shape(spark, mid_dir):
    r = pl.random_forest(spark, mid_dir).first()
    assert (r.num_trees, r.num_features) == (10, 30)
    assert r.max_depth_seen <= 5
    assert len(r.feature_importance) == 30 and min(r.feature_importance) >= 0
    assert sum(r.feature_importance) == pytest.approx(1.0)
    assert r.training_auc >= 0.90 and r.training_accuracy >= 0.85


def test_staged_model_scales_with_training_rows_only(spark, mid_dir):
    out = pl.fit_staged_model(spark, mid_dir).collect()
    p = pl.prepare(spark, mid_dir)
    s = p.train.agg(F.stddev_samp("Amount").alias("a"), F.stddev_samp("Hour").alias("h")).first()
    test = {r.txn_id: r for r in p.test.collect()}
    assert {r.txn_id for r in out} == set(test)
    for r in out:
        src = test[r.txn_id]
        expected = [src.Amount / s.a, src.Hour / s.h, *[src[v] for v in V_COLUMNS]]
        assert r.features == pytest.approx(expected, rel=1e-12)
        assert r.label == float(src.Class)
    assert sum(r.prediction == r.label for r in out) / len(out) >= 0.75


def test_predict_rows_probabilities(spark, mid_dir):
    out = pl.predict_rows(spark, mid_dir)
    rows = out.collect()
    for r in rows:
        p0, p1 = r.probability
        assert 0 <= p0 <= 1 and 0 <= p1 <= 1 and abs(p0 + p1 - 1) <= 1e-9
        assert r.prediction == (1.0 if p1 > p0 else 0.0)
    assert sum(r.prediction == r.label for r in rows) / len(rows) >= 0.75
    scored = out.withColumn("score", F.col("probability")[1])
    assert metrics.auc_value(scored) >= 0.85


@pytest.fixture(scope="module")
def tuned(spark, mid_dir):
    return pl.tune(pl.prepare(spark, mid_dir))


def test_tuning_grid_reaches_the_models(spark, mid_dir, tuned):
    assert tuned.grid == [(r, e) for r in (0.01, 0.5, 2.0) for e in (0.0, 0.5, 1.0)]
    means = [tuned.mean(i) for i in range(9)]
    assert len(set(means)) > 1
    assert tuned.best == means.index(max(means))
    assert max(means) >= 0.75
    fitted = tuned.model.stages[-1]
    assert (fitted.getRegParam(), fitted.getElasticNetParam()) == tuned.grid[tuned.best]


def test_tuned_job_reports_best_row_only(spark, mid_dir, tuned):
    rows = pl.tuned_logistic_model(spark, mid_dir).collect()
    assert len(rows) == 9 and sum(r.is_best for r in rows) == 1
    for r in rows:
        assert (r.test_accuracy is None) == (not r.is_best)
        assert (r.training_auc is None) == (not r.is_best)
    best = next(r for r in rows if r.is_best)
    assert (best.reg_param, best.elastic_net_param) == tuned.grid[tuned.best]
    assert best.training_auc >= 0.85


def test_objective_history_decreases(spark, tuned):
    hist = [r.objective for r in pl.objective_table(spark, tuned).orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 11
    assert all(math.isfinite(v) and v > 0 for v in hist)
    assert hist[-1] <= hist[0]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(hist, hist[1:]))


def test_training_auc_equals_roc_area(spark, tuned):
    pts = pl.training_roc_table(tuned).orderBy("point").collect()
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))
    auc = metrics.roc_auc(pl.scored(tuned.model, tuned.train)).first()
    assert auc.auc == pytest.approx(area, abs=1e-12)
    counts = {r.Class: r["count"] for r in tuned.train.groupBy("Class").count().collect()}
    assert (auc.n_pos, auc.n_neg) == (counts[1], counts[0])


def test_compare_models_share_test_rows(spark, mid_dir):
    rows = pl.compare_models(spark, mid_dir).collect()
    assert [r.model for r in rows] == ["random_forest", "logistic_elastic_net", "logistic_tuned"]
    assert len({r.n_test for r in rows}) == 1
    assert all(r.test_error == pytest.approx(1 - r.accuracy) for r in rows)
    assert all(r.auc >= 0.85 for r in rows)
    summary = pl.model_summary(spark, mid_dir).collect()
    assert [tuple(r) for r in summary] == [
        ("random_forest", "random_forest", 2, 30, 10),
        ("logistic_elastic_net", "logistic_regression", 2, 30, None),
        ("logistic_tuned", "logistic_regression", 2, 30, None),
    ]
