"""The distributed Newton fit matches a direct NumPy Newton solution of the same objective."""

from __future__ import annotations

import numpy as np
import pytest

from fraudscope.operators.logistic import ModelSpec, fit_many, fold_accuracy


def _newton(X, y, C, iters=100):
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


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    n = 400
    X = rng.normal(size=(n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(-(1.5 * X[:, 0] - X[:, 1] + 0.3)))).astype(float)
    folds = np.arange(n) % 4
    rows = [(float(a), float(b), float(c), float(t), int(f)) for (a, b, c), t, f in zip(X, y, folds)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, label double, fold int").repartition(3)
    return X, y, folds, df


def test_matches_numpy_newton(planted):
    X, y, folds, df = planted
    specs = [ModelSpec(1e-4), ModelSpec(1.0), ModelSpec(50.0), ModelSpec(1.0, held_out=2)]
    fits = fit_many(df, ["x1", "x2", "x3"], specs, fold_col="fold")
    for fit in fits:
        rows = folds != fit.spec.held_out if fit.spec.held_out is not None else np.ones(len(y), bool)
        w = _newton(X[rows], y[rows], fit.spec.C)
        assert fit.converged
        assert np.allclose(np.append(fit.coefficients, fit.intercept), w, atol=1e-8, rtol=1e-8)


def test_fold_accuracy_counts(planted):
    X, y, folds, df = planted
    specs = [ModelSpec(1.0, held_out=f) for f in range(4)]
    fits = fit_many(df, ["x1", "x2", "x3"], specs, fold_col="fold")
    counts = fold_accuracy(df, ["x1", "x2", "x3"], fits)
    for fit, (n, correct) in zip(fits, counts):
        on = folds == fit.spec.held_out
        pred = (X[on] @ fit.coefficients + fit.intercept > 0).astype(float)
        assert n == on.sum() and correct == int((pred == y[on]).sum())


def test_row_weights_equal_repeated_rows(spark, planted):
    X, y, _, df = planted
    weighted = df.selectExpr("*", "IF(label = 1, 3.0D, 1.0D) AS weight")
    fit = fit_many(weighted, ["x1", "x2", "x3"], [ModelSpec(1.0)], weight_col="weight")[0]
    times = np.where(y == 1, 3, 1)
    w = _newton(np.repeat(X, times, axis=0), np.repeat(y, times), 1.0)
    assert np.allclose(np.append(fit.coefficients, fit.intercept), w, atol=1e-8, rtol=1e-8)
