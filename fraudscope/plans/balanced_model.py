"""Second-stage jobs: an L2 logistic model on exactly balanced data, and its tuning.

Rows are the distinct transactions with every model feature present. Amount and Hour
are standardised with statistics of the training rows, the classes are balanced by
undersampling, and the balanced rows are split exactly 70/30. Logistic models use the
inverse-strength objective  w.w / 2 + C * sum of log losses  (intercept unpenalised),
fitted by the distributed Newton method in ``operators.logistic``; a whole grid of C
values times folds is fitted together, one Spark pass per Newton iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import all_present, clean
from fraudscope.operators import features as feat
from fraudscope.operators import metrics, sampling
from fraudscope.operators.enrich import dedupe
from fraudscope.operators.logistic import LogisticFit, ModelSpec, fit_many, fold_accuracy
from fraudscope.schema import REQUIRED_FOR_MODEL, V_COLUMNS
from fraudscope.session import cut_lineage, sized_for_reuse, work_path
from fraudscope.sources.tables import card_txns

SEED = sampling.DEFAULT_SEED

# Model inputs in order: V1..V28, then the standardised Amount and Hour.
FEATURES = [*V_COLUMNS, "Amount_scaled", "Hour_scaled"]
TERMS = [*V_COLUMNS, "Amount", "Hour"]

# The C candidates of the search: 100 values 10^(-5 + 7 i / 99), i = 0..99.
C_GRID = [10.0 ** (-5 + 7 * i / 99) for i in range(100)]

# Columns whose distributions hardly differ between fraud and normal rows, judged by eye.
WEAK_FEATURES = ["V8", "V13", "V15", "V20", "V22", "V23", "V25", "V26", "V27", "V28"]

# Alert thresholds of the next-day backtest.
THRESHOLDS = [i / 10 for i in range(1, 10)]
DAY_SECONDS = 86400

BALANCED_MODEL_PATH = "balanced_logistic_model/model"
CLASS_WEIGHTED_PATH = "class_weighted_model"
CALIBRATED_SCORES_PATH = "calibrated_fraud_probability/scores"

# The three strengths compared one by one.
COMPARED_C = [0.0001, 1000.0, 0.5]


@dataclass
class BalancedData:
    rows: DataFrame          # balanced, scaled rows with split column
    scaler: feat.ScalerFit   # fitted on the training rows

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def model_rows(df: DataFrame) -> DataFrame:
    """Distinct complete transactions with Hour and a double label."""
    return dedupe(_complete(df))


def _complete(df: DataFrame) -> DataFrame:
    """Complete rows, copies included, with the columns a model needs."""
    rows = feat.with_model_columns(feat.complete_rows(df))
    return rows.select("txn_id", "Class", "label", "Amount", "Hour", *V_COLUMNS)


def balanced_data(df: DataFrame, seed: int = SEED, train_share: float = 0.7) -> BalancedData:
    """Balance by undersampling, split exactly, and standardise with training statistics."""
    balanced = sampling.undersample(_complete(df), seed=seed, distinct=True)
    split = sized_for_reuse(sampling.exact_split(balanced, train_share, seed=seed))
    scaler = feat.fit_standard(split.filter(F.col("split") == "train"), ["Amount", "Hour"])
    return BalancedData(feat.standardize(split, scaler), scaler)


@dataclass(frozen=True)
class KeptLogistic:
    """A logistic model together with the scaler its inputs need, ready to score raw transactions."""

    intercept: float
    weights: dict[str, float]   # by term: V1..V28, Amount, Hour
    scaler: feat.ScalerFit

    def margin(self) -> Column:
        """Log odds of fraud of a row with Hour, Amount and V1..V28."""
        margin = F.lit(self.intercept)
        for term, weight in self.weights.items():
            value = self.scaler.column(term) if term in self.scaler.columns else F.col(term)
            margin = margin + F.lit(weight) * value
        return margin

    def probability(self) -> Column:
        """Probability of fraud of a row with Time, Amount and V1..V28; NULL if one is missing."""
        complete = all_present([*REQUIRED_FOR_MODEL, "Time"])
        return F.when(complete, F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin())))


def kept(fit: LogisticFit, scaler: feat.ScalerFit) -> KeptLogistic:
    return KeptLogistic(float(fit.intercept), dict(zip(TERMS, map(float, fit.coefficients), strict=True)), scaler)


def _scored(rows: DataFrame, fit: LogisticFit) -> DataFrame:
    return rows.withColumn("score", fit.probability(FEATURES)).withColumn(
        "prediction", (F.col("score") > 0.5).cast("double")
    )


def save_logistic(spark: SparkSession, model: KeptLogistic, path: str) -> None:
    """Keep a model and its scaler as one small table: a row per term."""
    scales = {c: (m, s) for c, m, s in zip(model.scaler.columns, model.scaler.means, model.scaler.scales, strict=True)}
    rows = [("intercept", model.intercept, False, None, None)]
    rows += [(t, w, t in scales, *scales.get(t, (None, None))) for t, w in model.weights.items()]
    schema = "term string, coefficient double, is_scaled boolean, mean double, scale double"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def load_logistic(spark: SparkSession, path: str) -> KeptLogistic:
    """The model that :func:`save_logistic` kept at ``path``."""
    rows = spark.read.parquet(path).collect()
    scaled = [r for r in rows if r.is_scaled]
    scaler = feat.ScalerFit(*(tuple(r[c] for r in scaled) for c in ("term", "mean", "scale")))
    weights = {r.term: r.coefficient for r in rows}
    return KeptLogistic(weights.pop("intercept"), weights, scaler)


def _fit_balanced(df: DataFrame, seed: int, C: float = 1.0):
    data = balanced_data(df, seed)
    fit = fit_many(data.train, FEATURES, [ModelSpec(C)])[0]
    return data, fit


def balanced_logistic_model(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Fit L2 logistic (C = 1) on the balanced training rows and report held-out results."""
    data, fit = _fit_balanced(card_txns(spark, tables_dir), seed)
    save_logistic(spark, kept(fit, data.scaler), work_path(spark, BALANCED_MODEL_PATH))
    test = _scored(data.test, fit)
    counts = data.rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Class") == 1).alias("fraud")
    )
    c = {r.split: (r.n, r.fraud) for r in counts.collect()}
    n_train, n_test = c.get("train", (0, 0))[0], c.get("test", (0, 0))[0]
    acc = metrics.accuracy(test).first().accuracy
    auc = metrics.auc_value(test)
    share = (c["test"][1] / n_test) if n_test else None
    return spark.createDataFrame(
        [(n_train + n_test, n_train, n_test, share, acc, auc)],
        "n_balanced bigint, n_train bigint, n_test bigint, test_fraud_share double, accuracy double, auc double",
    )


def held_out_roc(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """ROC points of the balanced model on its held-out rows."""
    data, fit = _fit_balanced(card_txns(spark, tables_dir), seed)
    test = _scored(data.test, fit)
    return metrics.roc_curve(test).withColumn("population", F.lit("test")).orderBy("point")


def weak_feature_refit(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Held-out accuracy and area of the balanced model with all features and without the weak
    ones, fitted on the same training rows."""
    data = balanced_data(card_txns(spark, tables_dir), seed)

    def held_out(features: Sequence[str]) -> tuple[float | None, float | None]:
        fit = fit_many(data.train, features, [ModelSpec(1.0)])[0]
        test = data.test.withColumn("score", fit.probability(features))
        test = test.withColumn("prediction", (F.col("score") > 0.5).cast("double"))
        return metrics.accuracy(test).first().accuracy, metrics.auc_value(test)

    every = held_out(FEATURES)
    reduced = held_out([f for f in FEATURES if f not in WEAK_FEATURES])
    columns = []
    for name, a, r in zip(("accuracy", "auc"), every, reduced, strict=True):
        change = None if a is None or r is None else r - a
        columns += [(f"{name}_all", a), (f"{name}_reduced", r), (f"{name}_change", change)]
    return spark.createDataFrame(
        [(data.train.count(), data.test.count(), *(v for _, v in columns))],
        "n_train bigint, n_test bigint, " + ", ".join(f"{n} double" for n, _ in columns),
    )


def class_weighted_model(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Whether to discard most normal transactions or to weight them, at the true fraud rate.

    All distinct complete transactions are split exactly 70/30. 'undersampled' learns from the
    training fraud and as many normal transactions; 'weighted' learns from every training
    transaction, with both classes given the same total weight. Both are scored on the same,
    unbalanced test transactions. The fitted models are kept with their scalers, one folder each,
    under ``<shared folder>/fraudscope/class_weighted_model``.
    """
    split = sampling.exact_split(model_rows(card_txns(spark, tables_dir)), 0.7, seed=seed)
    train, test = (split.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    sizes = sampling.class_counts(train)
    n_train = sum(sizes.values())
    weight = F.lit(0.0)
    for value, n in sizes.items():
        weight = F.when(F.col("Class") == value, F.lit(n_train / (2.0 * n))).otherwise(weight)
    balanced = sized_for_reuse(sampling.undersample(train, seed=seed))
    of_test = test.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("fraud_share")).first()
    found = []
    for name, rows, n in (
        ("undersampled", balanced.withColumn("weight", F.lit(1.0)), balanced.count()),
        ("weighted", train.withColumn("weight", weight), n_train),
    ):
        scaler = feat.fit_standard(rows, ["Amount", "Hour"])
        fit = fit_many(feat.standardize(rows, scaler), FEATURES, [ModelSpec(1.0)], weight_col="weight")[0]
        model = kept(fit, scaler)
        save_logistic(spark, model, work_path(spark, f"{CLASS_WEIGHTED_PATH}/{name}"))
        quality = metrics.ranking_quality(_ranked(test, model)).first()
        found.append((name, n, of_test.n, of_test.fraud_share, quality.auc, quality.average_precision))
    return spark.createDataFrame(
        found,
        "model string, n_fit bigint, n_test bigint, test_fraud_share double, auc double, average_precision double",
    )


def _ranked(rows: DataFrame, model: KeptLogistic) -> DataFrame:
    """Label and margin of complete rows. Unlike probabilities, margins of near certain rows don't tie at 1."""
    return rows.select("label", model.margin().alias("score"))


def fit_on_all(df: DataFrame, seed: int = SEED) -> KeptLogistic:
    """The balanced L2 model (C = 1) fitted and scaled on all balanced rows of ``df``."""
    data = balanced_data(df, seed, train_share=1.0)
    return kept(fit_many(data.rows, FEATURES, [ModelSpec(1.0)])[0], data.scaler)


def next_day_backtest(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """What each alert threshold catches and costs on the transactions after the first day,
    for a model fitted on the first day alone. Incomplete transactions never alert."""
    txns = card_txns(spark, tables_dir)
    model = fit_on_all(txns.filter(F.col("Time") < DAY_SECONDS), seed)
    later = feat.with_model_columns(dedupe(txns.filter(F.col("Time") >= DAY_SECONDS)))
    fraud = F.col("Class") == 1
    amount = F.coalesce(clean("Amount"), F.lit(0.0)).cast("decimal(18,2)")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, amount)), F.lit(0)).cast("decimal(18,2)")

    scored = later.select("Class", "Amount", F.coalesce(model.probability(), F.lit(-1.0)).alias("p"))
    one = scored.agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count_if(fraud).alias("n_fraud"),
        total(fraud).alias("fraud_amount"),
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("threshold"),
                    F.count_if(F.col("p") > t).alias("alerts"),
                    F.count_if(fraud & (F.col("p") > t)).alias("caught"),
                    total(fraud & (F.col("p") > t)).alias("caught_amount"),
                )
                for t in THRESHOLDS
            ]
        ).alias("by_threshold"),
    )
    return one.select("n_txns", "n_fraud", "fraud_amount", F.inline("by_threshold")).select(
        "threshold", "n_txns", "n_fraud", "fraud_amount", "alerts", "caught", "caught_amount",
        F.try_divide("caught", "alerts").alias("precision"),
        F.try_divide("caught", "n_fraud").alias("recall"),
    )


def calibrated_fraud_probability(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Probabilities after the first day, corrected to the true fraud rate, against the fraud that occurred.

    Balancing keeps only a share b of the normal transactions, so a model fitted on the balanced
    first day gives probabilities p that are too high; b p / (b p + 1 - p) is right at the true rate.
    One row per tenth of the corrected probability. The corrected probability of every scored
    transaction is saved in ``<shared folder>/fraudscope/calibrated_fraud_probability/scores``.
    """
    txns = card_txns(spark, tables_dir)
    first_day = txns.filter(F.col("Time") < DAY_SECONDS)
    model = fit_on_all(first_day, seed)
    sizes = sampling.class_counts(feat.complete_rows(first_day).select("txn_id", "Class").dropDuplicates(["txn_id"]))
    n_normal = sizes.get(0, 0)
    b = F.lit(min(sizes.get(1, 0), n_normal) / n_normal if n_normal else 1.0)
    later = feat.with_model_columns(dedupe(txns.filter(F.col("Time") >= DAY_SECONDS)))
    p = F.col("uncorrected")
    scored = later.select("txn_id", "Class", model.probability().alias("uncorrected")).filter(p.isNotNull())
    path = work_path(spark, CALIBRATED_SCORES_PATH)
    scored.withColumn("corrected", b * p / (b * p + 1 - p)).write.mode("overwrite").parquet(path)
    band = F.lit(1)
    for edge in THRESHOLDS:
        band = band + (F.col("corrected") >= edge).cast("int")
    found = spark.read.parquet(path).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count_if(F.col("Class") == 1).alias("n_fraud"),
        F.avg("uncorrected").alias("mean_uncorrected"),
        F.avg("corrected").alias("mean_corrected"),
        F.avg("Class").alias("fraud_rate"),
    )
    bands = spark.range(1, len(THRESHOLDS) + 2).select(F.col("id").cast("int").alias("band"))
    return bands.join(found, "band", "left").fillna(0, ["n_txns", "n_fraud"])


def score_with_kept(records: DataFrame, model: KeptLogistic) -> DataFrame:
    """Fraud probability and predicted class of every record; NULL where an input is missing."""
    p = F.col("fraud_probability")
    scored = feat.with_model_columns(records).withColumn("fraud_probability", model.probability())
    return scored.select(
        "file_name", "line_no", "txn_id", "Class", p, F.when(p.isNotNull(), (p > 0.5).cast("int")).alias("prediction")
    )


def kept_balanced_model(spark: SparkSession, tables_dir: str) -> KeptLogistic:
    """The model that :func:`balanced_logistic_model` fits and keeps, read back from its folder."""
    balanced_logistic_model(spark, tables_dir)
    return load_logistic(spark, work_path(spark, BALANCED_MODEL_PATH))


def retrain_with_records(known: DataFrame, records: DataFrame, model_dir: str, seed: int = SEED) -> DataFrame:
    """Compare a model of the ``known`` transactions with one that also learns from new records.

    New are complete ``records`` whose txn_id is unknown, the first by file and line of each.
    Of these, 70% join the training rows of the second model; both models are scored on the
    rest, and the one with the larger area under the ROC is kept in ``model_dir`` (the current
    one on ties or when the rest lacks a class).
    """
    spark = known.sparkSession
    columns = ["txn_id", "Time", "Amount", "Class", *V_COLUMNS]
    complete = records.filter(all_present([*REQUIRED_FOR_MODEL, "Time"]))
    first = complete.groupBy("txn_id").agg(
        F.min_by(F.struct(*columns[1:]), F.struct("file_name", "line_no")).alias("first")
    )
    new = first.select("txn_id", "first.*").join(known.select("txn_id"), "txn_id", "left_anti")
    new = cut_lineage(sampling.exact_split(new, 0.7, seed=seed, purpose="new-records"))
    held_out = feat.with_model_columns(new.filter("split = 'test'"))
    extended = known.select(columns).unionByName(new.filter("split = 'train'").select(columns))
    n_known = feat.complete_rows(known).select("txn_id").distinct().count()
    n_test = held_out.count()
    found = []
    for name, rows, n in (("current", known, n_known), ("retrained", extended, n_known + new.count() - n_test)):
        model = fit_on_all(rows, seed)
        found.append((name, n, metrics.auc_value(held_out.withColumn("score", model.probability())), model))
    (_, _, now, _), (_, _, then, _) = found
    best = int(now is not None and then is not None and then > now)
    save_logistic(spark, found[best][3], model_dir)
    return spark.createDataFrame(
        [(name, n, n_test, auc, i == best) for i, (name, n, auc, _) in enumerate(found)],
        "model string, n_available bigint, n_test bigint, auc double, is_kept boolean",
    )


def logistic_l2(spark: SparkSession, tables_dir: str, C: float = 1.0) -> DataFrame:
    """Coefficients of L2 logistic regression (C = 1) on all distinct complete rows,
    Amount and Hour standardised over those rows."""
    rows = model_rows(card_txns(spark, tables_dir))
    scaler = feat.fit_standard(rows, ["Amount", "Hour"])
    fit = fit_many(feat.standardize(rows, scaler), FEATURES, [ModelSpec(C)])[0]
    terms = [("intercept", float(fit.intercept))] + [(t, float(w)) for t, w in zip(TERMS, fit.coefficients)]
    return spark.createDataFrame(terms, "term string, coefficient double")


# --- cross-validated searches over C ----------------------------------------------------

@dataclass
class SearchResult:
    Cs: list[float]
    folds: int
    accuracy: dict            # (c_index, fold) -> accuracy
    n_test: dict              # fold -> rows
    best: int

    def mean(self, i: int) -> float:
        return sum(self.accuracy[(i, f)] for f in range(self.folds)) / self.folds


def cross_validate(rows: DataFrame, Cs: list[float], folds: int, fold_col: str = "fold") -> SearchResult:
    """Fit every (C, held-out fold) model together and score each on its fold."""
    specs = [ModelSpec(C, f) for C in Cs for f in range(folds)]
    fits = fit_many(rows, FEATURES, specs, fold_col=fold_col)
    counts = fold_accuracy(rows, FEATURES, fits, fold_col=fold_col)
    acc, n_test = {}, {}
    for k, (spec, (n, correct)) in enumerate(zip(specs, counts)):
        i, f = divmod(k, folds)
        acc[(i, f)] = correct / n if n else None
        n_test[f] = n
    means = [sum(acc[(i, f)] or 0.0 for f in range(folds)) / folds for i in range(len(Cs))]
    top = max(means)
    best = next(i for i, m in enumerate(means) if m >= top - 1e-12)
    return SearchResult(list(Cs), folds, acc, n_test, best)




def _search(spark: SparkSession, tables_dir: str, seed: int, Cs: list[float], refit_name: str | None):
    data = balanced_data(card_txns(spark, tables_dir), seed)
    rows = sized_for_reuse(sampling.kfold_assign(data.rows, 5, seed=seed))
    result = cross_validate(rows, Cs, 5)
    if refit_name:
        best = fit_many(rows, FEATURES, [ModelSpec(Cs[result.best])])[0]
        save_logistic(spark, kept(best, data.scaler), work_path(spark, refit_name))
    return result


def logistic_c_search(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Five-fold accuracy of every C candidate on the balanced rows, per fold; the best C is
    refitted on all balanced rows and kept."""
    r = _search(spark, tables_dir, seed, C_GRID, "logistic_c_search/best_model")
    out = [
        (i, r.Cs[i], f, r.accuracy[(i, f)], r.mean(i), i == r.best)
        for i in range(len(r.Cs))
        for f in range(r.folds)
    ]
    return spark.createDataFrame(
        out, "c_index int, C double, fold int, accuracy double, mean_accuracy double, is_best boolean"
    )


def grid_search_c(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Mean five-fold accuracy per C candidate and the chosen one, refitted on all rows."""
    r = _search(spark, tables_dir, seed, C_GRID, "grid_search_c/best_model")
    out = [(i, r.Cs[i], r.mean(i), i == r.best) for i in range(len(r.Cs))]
    return spark.createDataFrame(out, "c_index int, C double, mean_accuracy double, is_best boolean")


def best_model_scores(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Fold scores of the winning C on the same folds that chose it."""
    r = _search(spark, tables_dir, seed, C_GRID, None)
    b = r.best
    out = [(r.Cs[b], f, r.accuracy[(b, f)], r.mean(b), "selection_folds") for f in range(r.folds)]
    return spark.createDataFrame(out, "C double, fold int, accuracy double, mean_accuracy double, population string")


def compare_regularization(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Five-fold scores for C of 0.0001, 1000 and 0.5, each with its own mean."""
    r = _search(spark, tables_dir, seed, COMPARED_C, None)
    out = [(r.Cs[i], f, r.accuracy[(i, f)], r.mean(i)) for i in range(len(r.Cs)) for f in range(r.folds)]
    return spark.createDataFrame(out, "C double, fold int, accuracy double, mean_accuracy double")


def cross_val_scores(spark: SparkSession, tables_dir: str, seed: int = SEED, k: int = 10) -> DataFrame:
    """Ten-fold accuracy of the C = 1 model with class-stratified, unshuffled folds."""
    data = balanced_data(card_txns(spark, tables_dir), seed)
    rows = sized_for_reuse(sampling.stratified_kfold_assign(data.rows, k))
    r = cross_validate(rows, [1.0], k)
    out = [(f, r.n_test.get(f, 0), r.accuracy[(0, f)]) for f in range(k)]
    return spark.createDataFrame(out, "fold int, n_test bigint, accuracy double")
