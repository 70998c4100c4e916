"""Evaluation of scored tables: accuracy, exact ROC curve and area, and a thinned area.

Rows are first grouped by distinct score (tied scores form one curve point), then the
curve is built with exact running totals in descending score order. Only a handful of
numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.operators.ordered import running_totals


def logistic_probability(
    weights: Mapping[str, float], intercept: float, digits: int | None = None
) -> Column:
    """1 / (1 + exp(-m)) with m = intercept + sum of weight * column, as a column expression."""
    margin = F.lit(float(intercept))
    for name, w in weights.items():
        margin = margin + F.lit(float(w)) * F.col(name)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return F.round(p, digits) if digits is not None else p


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, correct, accuracy and test_error = 1 - accuracy; NULL rates when n = 0."""
    agg = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col(label).cast("double") == F.col(prediction).cast("double")).cast("bigint").alias("correct"),
    )
    acc = F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double"))
    return agg.select("n", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("test_error"))


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score with its positive and negative row counts."""
    lab = F.col(label).cast("double")
    return scored.filter(F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count_if(lab == 1.0).cast("bigint").alias("pos"),
        F.count_if(lab == 0.0).cast("bigint").alias("neg"),
    )


def _totals(counts: DataFrame) -> tuple[int, int]:
    row = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    return int(row.p or 0), int(row.n or 0)


def _ratio(x: Column, total: int) -> Column:
    return F.lit(None).cast("double") if total == 0 else x.cast("double") / F.lit(float(total))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC: point 0 is (0, 0) with a NULL threshold, then one point per distinct
    score in descending order with the rates of rows scoring at or above it.

    Rates whose denominator (positives or negatives) is zero are NULL.
    """
    counts = score_counts(scored, score, label).withColumn("one", F.lit(1))
    n_pos, n_neg = _totals(counts)
    cum = running_totals(counts, "score", ["pos", "neg", "one"], descending=True)
    points = cum.select(
        F.col("cum_one").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_neg"), n_neg).alias("fpr"),
        _ratio(F.col("cum_pos"), n_pos).alias("tpr"),
    )
    origin = scored.sparkSession.range(1).select(
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        _ratio(F.lit(0), n_neg).alias("fpr"),
        _ratio(F.lit(0), n_pos).alias("tpr"),
    )
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """n_pos, n_neg and the exact trapezoid area under the ROC (ties count one half).

    Area = sum over distinct scores of neg * (positives scoring strictly higher + pos / 2),
    divided by n_pos * n_neg; NULL when either class is absent.
    """
    counts = score_counts(scored, score, label)
    n_pos, n_neg = _totals(counts)
    cum = running_totals(counts, "score", ["pos"], descending=True)
    area = cum.agg(F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("s"))
    auc = (
        F.lit(None).cast("double")
        if n_pos == 0 or n_neg == 0
        else F.col("s") / F.lit(float(n_pos) * float(n_neg))
    )
    return area.select(
        F.lit(n_pos).cast("bigint").alias("n_pos"), F.lit(n_neg).cast("bigint").alias("n_neg"), auc.alias("auc")
    )


def auc_value(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    return roc_auc(scored, score, label).first().auc


def ranking_quality(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """The exact area under the ROC (``auc``, ties count one half) and ``average_precision``.

    Average precision is the sum over distinct scores, descending, of the precision of all rows
    at or above the score times the recall it adds. Where positives are rare it shows, unlike
    the area, how many false alerts come with each hit. Both are NULL if a class is absent.
    """
    cum = running_totals(score_counts(scored, score, label), "score", ["pos", "neg"], descending=True)
    alerts = F.col("cum_pos") + F.col("cum_neg")
    sums = cum.agg(
        F.sum("pos").cast("double").alias("p"),
        F.sum("neg").cast("double").alias("n"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("area"),
        F.sum(F.col("pos") * F.col("cum_pos") / alerts).alias("hits"),
    )
    both = (F.col("p") > 0) & (F.col("n") > 0)
    return sums.select(
        F.when(both, F.col("area") / (F.col("p") * F.col("n"))).alias("auc"),
        F.when(both, F.col("hits") / F.col("p")).alias("average_precision"),
    )


def approx_roc_auc(
    scored: DataFrame, score: str = "score", label: str = "label", max_points: int = 1000
) -> DataFrame:
    """Area under a curve thinned to at most ``max_points`` points plus the origin.

    Scores are cut at approximate quantiles; rows between two cuts count as tied, so the
    error is at most half the share of positive-negative pairs that share a slice.
    """
    rows = scored.filter(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")
    )
    probs = [i / max_points for i in range(1, max_points)]
    edges = rows.agg(F.percentile_approx("score", probs, 10 * max_points).alias("e")).first().e or []
    splits = [float("-inf"), *sorted(set(float(e) for e in edges)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="slice").transform(rows)
    slices = bucketed.groupBy("slice").agg(
        F.count_if(F.col("label") == 1.0).cast("bigint").alias("pos"),
        F.count_if(F.col("label") == 0.0).cast("bigint").alias("neg"),
    )
    n_pos, n_neg = _totals(slices)
    # At most max_points slices: a window over this small table is cheap.
    above = Window.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    area = slices.withColumn("above", F.coalesce(F.sum("pos").over(above), F.lit(0))).agg(
        F.sum(F.col("neg") * (F.col("above") + F.col("pos") / 2.0)).alias("s"),
        F.count(F.lit(1)).alias("k"),
    )
    auc = (
        F.lit(None).cast("double")
        if n_pos == 0 or n_neg == 0
        else F.col("s") / F.lit(float(n_pos) * float(n_neg))
    )
    return area.select(
        F.lit(n_pos).cast("bigint").alias("n_pos"),
        F.lit(n_neg).cast("bigint").alias("n_neg"),
        auc.alias("auc"),
        (F.col("k") + 1).cast("int").alias("points"),
    )
