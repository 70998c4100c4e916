"""L2-regularised logistic regression in the inverse-strength form, fitted by Newton's method
for many models at once.

Each model m minimises  w.w / 2 + C_m * sum over its training rows of log(1 + exp(-y' (w.x + b)))
(y' = +1 for label 1, -1 otherwise; the intercept b is not penalised); a row's loss can be
multiplied by a weight of its own. Its training rows
are all rows, or all rows outside one held-out fold, so a whole cross-validated grid of
C values is one family of models.

Every Newton iteration is a single Spark pass over the (persisted) rows: each task
computes, for every model, the loss, gradient and Hessian sums of its rows with numpy
on Arrow batches; the per-task partial sums are added per model in a tree, so no task
receives more than a fixed number of them; finished models take no further part; the
driver receives one small (d+1) x (d+1) system per model and solves it. Only model
parameters and their statistics reach the driver. A step that raises the objective is
halved on the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_FOLD = -1

# Models evaluated together per batch; bounds the rows x models arrays in a task.
_MODEL_CHUNK = 64

# Partial sums of one model that one task adds up.
_FAN_IN = 64


@dataclass(frozen=True)
class ModelSpec:
    """One model of the family: inverse strength ``C`` and the fold it leaves out (or none)."""

    C: float
    held_out: int | None = None


@dataclass
class LogisticFit:
    spec: ModelSpec
    coefficients: np.ndarray
    intercept: float
    objective: float
    iterations: int
    converged: bool

    def margin(self, feature_cols: Sequence[str]):
        m = F.lit(float(self.intercept))
        for name, w in zip(feature_cols, self.coefficients):
            m = m + F.lit(float(w)) * F.col(name)
        return m

    def probability(self, feature_cols: Sequence[str]):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(feature_cols)))


_PARTIAL = T.StructType(
    [
        T.StructField("model", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("stats", T.ArrayType(T.DoubleType())),
    ]
)


def _masks(folds: np.ndarray, held_out: np.ndarray) -> np.ndarray:
    """rows x models: 1.0 where the row trains the model."""
    return (folds[:, None] != held_out[None, :]).astype(float)


def _partial_sums(feature_cols, weights_bc, held_out_arr, label_col, fold_col, weight_col):
    d = len(feature_cols)

    def run(batches):
        W = weights_bc.value  # models x (d + 1)
        M = W.shape[0]
        size = 1 + (d + 1) + (d + 1) * (d + 1)
        acc = np.zeros((M, size))
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.column_stack([pdf[list(feature_cols)].to_numpy(dtype=float), np.ones(len(pdf))])
            y = pdf[label_col].to_numpy(dtype=float)
            folds = pdf[fold_col].to_numpy(dtype=np.int64) if fold_col else np.full(len(pdf), NO_FOLD)
            share = pdf[weight_col].to_numpy(dtype=float)[:, None] if weight_col else 1.0
            sign = (2.0 * y - 1.0)[:, None]
            # Models are processed in chunks so the rows x models arrays stay small.
            for lo in range(0, M, _MODEL_CHUNK):
                hi = min(M, lo + _MODEL_CHUNK)
                mask = _masks(folds, held_out_arr[lo:hi]) * share
                z = X @ W[lo:hi].T
                loss = np.logaddexp(0.0, -sign * z) * mask
                p = 1.0 / (1.0 + np.exp(-z))
                resid = (p - y[:, None]) * mask
                curv = p * (1.0 - p) * mask
                acc[lo:hi, 0] += loss.sum(axis=0)
                acc[lo:hi, 1 : d + 2] += resid.T @ X
                for k in range(hi - lo):
                    acc[lo + k, d + 2 :] += ((X * curv[:, k : k + 1]).T @ X).ravel()
        yield _partial_rows(acc)

    return run


def _partial_rows(acc: np.ndarray) -> pd.DataFrame:
    """This task's sums, one row per model."""
    return pd.DataFrame(
        {"model": np.arange(len(acc), dtype=np.int32), "part": TaskContext.get().partitionId(), "stats": list(acc)}
    )


def _add_partials(pdf: pd.DataFrame) -> pd.DataFrame:
    total = np.sum(np.stack(pdf["stats"].to_numpy()), axis=0)
    return pd.DataFrame({"model": pdf["model"].iloc[:1], "part": pdf["part"].iloc[:1] // _FAN_IN, "stats": [total]})


def _summed(partial: DataFrame, parts: int) -> list:
    """One row per model: the sums over all ``parts`` tasks, added ``_FAN_IN`` at a time."""
    while parts > 1:
        partial = partial.groupBy("model", F.floor(F.col("part") / _FAN_IN)).applyInPandas(_add_partials, _PARTIAL)
        parts = -(-parts // _FAN_IN)
    return partial.collect()


def fit_many(
    df: DataFrame,
    feature_cols: Sequence[str],
    specs: Sequence[ModelSpec],
    label_col: str = "label",
    fold_col: str | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
    weight_col: str | None = None,
) -> list[LogisticFit]:
    """Fit every model in ``specs`` on its training rows of ``df``.

    ``fold_col`` holds each row's fold (int); a model with ``held_out = f`` trains on the
    rows whose fold differs from f. ``weight_col`` multiplies each row's loss. Converges to the unique optimum (strictly convex).
    """
    spark = df.sparkSession
    d = len(feature_cols)
    cols = [*feature_cols, label_col, *(c for c in (fold_col, weight_col) if c)]
    data = df.select(*[F.col(c).cast("double") if c != fold_col else F.col(c).cast("int") for c in cols])
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    parts = data.rdd.getNumPartitions()
    M = len(specs)
    held_out = np.array([NO_FOLD - 1 if s.held_out is None else s.held_out for s in specs], dtype=np.int64)
    Cs = np.array([s.C for s in specs], dtype=float)
    penal = np.ones(d + 1)
    penal[d] = 0.0

    W = np.zeros((M, d + 1))
    prev_W = W.copy()
    prev_obj = np.full(M, np.inf)
    step = np.zeros((M, d + 1))
    shrink = np.ones(M)
    done = np.zeros(M, dtype=bool)
    iterations = np.zeros(M, dtype=int)
    final_obj = np.full(M, np.nan)
    try:
        for _ in range(max_iter):
            active = np.flatnonzero(~done)
            bc = spark.sparkContext.broadcast(W[active])
            sums = _partial_sums(feature_cols, bc, held_out[active], label_col, fold_col, weight_col)
            partial = data.mapInPandas(sums, _PARTIAL)
            rows = _summed(partial, parts)
            bc.unpersist()
            stats = np.zeros((M, 1 + (d + 1) + (d + 1) ** 2))
            for r in rows:
                stats[active[r.model]] = np.asarray(r.stats)
            loss = stats[:, 0]
            grad_data = stats[:, 1 : d + 2]
            hess_data = stats[:, d + 2 :].reshape(M, d + 1, d + 1)
            obj = 0.5 * np.sum((W * penal) ** 2, axis=1) + Cs * loss
            newW = W.copy()
            for m in range(M):
                if done[m]:
                    continue
                if obj[m] <= prev_obj[m] + 1e-12 * max(1.0, abs(prev_obj[m])):
                    g = W[m] * penal + Cs[m] * grad_data[m]
                    H = np.diag(penal) + Cs[m] * hess_data[m]
                    try:
                        delta = np.linalg.solve(H, g)
                    except np.linalg.LinAlgError:
                        delta = np.linalg.lstsq(H, g, rcond=None)[0]
                    prev_W[m], prev_obj[m], step[m], shrink[m] = W[m], obj[m], delta, 1.0
                    iterations[m] += 1
                    final_obj[m] = obj[m]
                    if np.max(np.abs(delta)) <= tol * (1.0 + np.max(np.abs(W[m]))):
                        done[m] = True
                        newW[m] = W[m] - delta
                        continue
                    newW[m] = W[m] - delta
                else:
                    shrink[m] *= 0.5
                    newW[m] = prev_W[m] - shrink[m] * step[m]
                    if shrink[m] < 1e-12:
                        done[m] = True
                        newW[m] = prev_W[m]
            W = newW
            if done.all():
                break
    finally:
        data.unpersist()
    if not done.all():
        raise RuntimeError(f"{int((~done).sum())} of {M} logistic fits did not converge in {max_iter} iterations")
    return [
        LogisticFit(specs[m], W[m, :d].copy(), float(W[m, d]), float(final_obj[m]), int(iterations[m]), bool(done[m]))
        for m in range(M)
    ]


def fold_accuracy(
    df: DataFrame,
    feature_cols: Sequence[str],
    fits: Sequence[LogisticFit],
    label_col: str = "label",
    fold_col: str = "fold",
) -> list[tuple[int, int]]:
    """(rows, correct predictions) of each model on its held-out fold; probability > 0.5
    predicts class 1."""
    W = np.array([np.append(f.coefficients, f.intercept) for f in fits])
    held = np.array([f.spec.held_out if f.spec.held_out is not None else NO_FOLD - 1 for f in fits])
    bc = df.sparkSession.sparkContext.broadcast(W)

    def run(batches):
        Wv = bc.value
        acc = np.zeros((len(Wv), 2))
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.column_stack([pdf[list(feature_cols)].to_numpy(dtype=float), np.ones(len(pdf))])
            y = pdf[label_col].to_numpy(dtype=float)
            folds = pdf[fold_col].to_numpy(dtype=np.int64)
            on_fold = (folds[:, None] == held[None, :]).astype(float)
            pred = ((X @ Wv.T) > 0.0).astype(float)
            correct = (pred == y[:, None]).astype(float) * on_fold
            acc[:, 0] += on_fold.sum(axis=0)
            acc[:, 1] += correct.sum(axis=0)
        yield _partial_rows(acc)

    data = df.select(*[F.col(c).cast("double") for c in [*feature_cols, label_col]], F.col(fold_col).cast("int"))
    rows = _summed(data.mapInPandas(run, _PARTIAL), data.rdd.getNumPartitions())
    bc.unpersist()
    out = [(0, 0)] * len(fits)
    for r in rows:
        out[r.model] = (int(round(r.stats[0])), int(round(r.stats[1])))
    return out
