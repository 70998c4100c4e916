"""Third-stage jobs: Spark ML pipelines on the enriched CSV folder.

Rows are the distinct transactions with every model feature present. Classes are
sampled to near balance (all fraud, normal rows with probability n_fraud / n_normal)
and split about 70/30 by keyed hashes, so both are fixed by the seed. The pipeline
assembles [Amount, Hour], divides it by its training sample standard deviation (no
centring), appends V1..V28, and ends in a classifier: a ten-tree random forest (after
category indexing of slots with at most four distinct values), an elastic-net logistic
regression, or a logistic regression tuned by three-fold cross-validation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import features as feat
from fraudscope.operators import metrics, sampling
from fraudscope.operators.enrich import enrich
from fraudscope.operators.logistic import ModelSpec, fit_many
from fraudscope.plans.enrichment import read_enriched, run_enrich_job
from fraudscope.schema import V_COLUMNS
from fraudscope.session import sized_for_reuse, work_path
from fraudscope.sources.tables import card_txns

SEED = sampling.DEFAULT_SEED
NUM_TREES = 10
REG_PARAMS = [0.01, 0.5, 2.0]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]
CV_FOLDS = 3
PARALLEL_FITS = 4
FOREST_MODEL_PATH = "forest_fraud_model/pipeline"


def feature_stages() -> list:
    """[Amount, Hour] scaled by sample stddev without centring, then V1..V28: 30 slots."""
    return [
        VectorAssembler(inputCols=["Amount", "Hour"], outputCol="feature1"),
        StandardScaler(inputCol="feature1", outputCol="feature1_scaled", withMean=False, withStd=True),
        VectorAssembler(inputCols=V_COLUMNS, outputCol="feature2"),
        VectorAssembler(inputCols=["feature1_scaled", "feature2"], outputCol="features"),
    ]


def forest_pipeline(seed: int = SEED) -> Pipeline:
    indexer = VectorIndexer(inputCol="features", outputCol="indexedFeatures", maxCategories=4, handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="indexedFeatures", numTrees=NUM_TREES, maxDepth=5, maxBins=32,
        impurity="gini", bootstrap=True, seed=seed,
    )
    return Pipeline(stages=[*feature_stages(), indexer, forest])


def elastic_net_pipeline() -> Pipeline:
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=10, regParam=0.3, elasticNetParam=0.8)
    return Pipeline(stages=[*feature_stages(), lr])


def tuning_pipeline() -> Pipeline:
    return Pipeline(stages=[*feature_stages(), LogisticRegression(labelCol="label", featuresCol="features", maxIter=10)])


def sampled_rows(enriched: DataFrame, seed: int = SEED) -> DataFrame:
    """Distinct complete rows, sampled to near balance, with a 70/30 ``split`` column."""
    rows = feat.complete_rows(enriched).select(
        "txn_id", "Class", F.col("Class").cast("double").alias("label"), "Amount", "Hour", *V_COLUMNS
    )
    sampled = sampling.stratified_sample(rows, seed=seed, distinct=True)
    return sized_for_reuse(sampling.random_split(sampled, (0.7, 0.3), seed=seed))


def enriched_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the first-stage job into a fresh folder and read that folder back."""
    folder = work_path(spark, "enriched_csv_for_models", fresh=True)
    run_enrich_job(spark, tables_dir, folder)
    return read_enriched(spark, folder)


@dataclass
class Prepared:
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def prepare(spark: SparkSession, tables_dir: str, seed: int = SEED, enriched: DataFrame | None = None) -> Prepared:
    """Model rows of the given enriched table, or of the transactions enriched on the way."""
    return Prepared(sampled_rows(enrich(card_txns(spark, tables_dir)) if enriched is None else enriched, seed))


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model output with ``score`` = probability of fraud as a plain number."""
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def evaluation(model_name: str, model: PipelineModel, test: DataFrame) -> dict:
    out = scored(model, test)
    acc = metrics.accuracy(out).first()
    return {
        "model": model_name,
        "n_test": acc.n,
        "test_fraud_share": out.agg(F.avg(F.col("label"))).first()[0],
        "accuracy": acc.accuracy,
        "test_error": acc.test_error,
        "auc": metrics.auc_value(out),
    }


def _count(df: DataFrame) -> int:
    return df.count()


# --- random forest ----------------------------------------------------------------------

def fit_forest(prepared: Prepared, seed: int = SEED) -> PipelineModel:
    return forest_pipeline(seed).fit(prepared.train)


def forest_fraud_model(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Save the enriched CSV folder, fit the forest pipeline on the training rows read from it,
    keep the pipeline, and report held-out results."""
    p = prepare(spark, tables_dir, seed, enriched_input(spark, tables_dir))
    model = fit_forest(p, seed)
    model.write().overwrite().save(work_path(spark, FOREST_MODEL_PATH))
    ev = evaluation("random_forest", model, p.test)
    return spark.createDataFrame(
        [(ev["model"], _count(p.train), ev["n_test"], ev["accuracy"], ev["test_error"], ev["auc"])],
        "model string, n_train bigint, n_test bigint, accuracy double, test_error double, auc double",
    )


def random_forest(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the forest on all sampled rows and report its shape and training fit."""
    p = prepare(spark, tables_dir, seed)
    model = forest_pipeline(seed).fit(p.rows)
    forest = model.stages[-1]
    out = scored(model, p.rows)
    acc = metrics.accuracy(out).first().accuracy
    auc = metrics.auc_value(out)
    depth = max(t.depth for t in forest.trees)
    importance = [float(v) for v in forest.featureImportances.toArray()]
    return spark.createDataFrame(
        [(forest.getNumTrees, forest.numFeatures, depth, importance, acc, auc)],
        "num_trees int, num_features int, max_depth_seen int, feature_importance array<double>, "
        "training_accuracy double, training_auc double",
    )


def forest_feature_importance(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The features of the kept forest ranked by their mean share of the decrease in Gini impurity."""
    forest_fraud_model(spark, tables_dir, seed)
    forest = PipelineModel.load(work_path(spark, FOREST_MODEL_PATH)).stages[-1]
    names = ["Amount", "Hour", *V_COLUMNS]
    found = [(name, float(v)) for name, v in zip(names, forest.featureImportances.toArray(), strict=True)]
    ranked = sorted(found, key=lambda x: -x[1])
    return spark.createDataFrame(
        [(name, v, i) for i, (name, v) in enumerate(ranked, 1)], "feature string, importance double, rank int"
    )


def fit_staged_model(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the whole forest pipeline on training rows, keep it, and apply it to test rows."""
    p = prepare(spark, tables_dir, seed)
    model = fit_forest(p, seed)
    model.write().overwrite().save(work_path(spark, "fit_staged_model/pipeline"))
    return model.transform(p.test).select(
        "txn_id", "label", vector_to_array("features").alias("features"), "prediction"
    )


def predict_rows(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Class probabilities and predicted class of every held-out row."""
    p = prepare(spark, tables_dir, seed)
    model = fit_forest(p, seed)
    return model.transform(p.test).select(
        "txn_id", "label", vector_to_array("probability").alias("probability"), "prediction"
    )


# --- elastic-net logistic regression ------------------------------------------------------

def elastic_net_fraud_model(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the elastic-net logistic pipeline on the training rows and report held-out results."""
    p = prepare(spark, tables_dir, seed)
    model = elastic_net_pipeline().fit(p.train)
    ev = evaluation("logistic_elastic_net", model, p.test)
    return spark.createDataFrame(
        [(ev["model"], _count(p.train), ev["n_test"], ev["accuracy"], ev["test_error"], ev["auc"],
          model.stages[-1].numFeatures)],
        "model string, n_train bigint, n_test bigint, accuracy double, test_error double, auc double, num_features int",
    )


def logistic_elastic_net(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Coefficients of the elastic-net logistic model fitted on all sampled rows."""
    p = prepare(spark, tables_dir, seed)
    lr = elastic_net_pipeline().fit(p.rows).stages[-1]
    terms = [("intercept", float(lr.intercept))] + [
        (f"f{j}", float(w)) for j, w in enumerate(lr.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term string, coefficient double")


# --- tuned logistic regression ------------------------------------------------------------

@dataclass
class Tuning:
    grid: list                  # [(reg_param, elastic_net_param)]
    fold_accuracy: list         # per grid point, accuracy on folds 0..k-1
    best: int
    model: PipelineModel        # best point refitted on all training rows
    train: DataFrame
    test: DataFrame

    def mean(self, i: int) -> float:
        accs = self.fold_accuracy[i]
        return sum(accs) / len(accs)


def tune(prepared: Prepared, seed: int = SEED, folds: int = CV_FOLDS) -> Tuning:
    """Three-fold search over the grid, each point fitted with the pipeline's own estimator."""
    pipeline = tuning_pipeline()
    lr = pipeline.getStages()[-1]
    grid_maps = ParamGridBuilder().addGrid(lr.regParam, REG_PARAMS).addGrid(lr.elasticNetParam, ELASTIC_NET_PARAMS).build()
    grid = [(m[lr.regParam], m[lr.elasticNetParam]) for m in grid_maps]
    train = sized_for_reuse(sampling.kfold_assign(prepared.train, folds, seed=seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def run(job):
            i, f = job
            model = pipeline.fit(train.filter(F.col("fold") != f), params=grid_maps[i])
            fitted = model.stages[-1]
            if (fitted.getRegParam(), fitted.getElasticNetParam()) != grid[i]:
                raise RuntimeError("grid values did not reach the fitted model")
            return i, f, metrics.accuracy(model.transform(train.filter(F.col("fold") == f))).first().accuracy

        jobs = [(i, f) for i in range(len(grid_maps)) for f in range(folds)]
        with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
            results = list(pool.map(run, jobs))
        acc = [[0.0] * folds for _ in grid_maps]
        for i, f, a in results:
            acc[i][f] = a if a is not None else 0.0
        means = [sum(a) / folds for a in acc]
        top = max(means)
        best = next(i for i, m in enumerate(means) if m >= top - 1e-12)
        model = pipeline.fit(prepared.train, params=grid_maps[best])
    finally:
        train.unpersist()
    return Tuning(grid, acc, best, model, prepared.train, prepared.test)


def _save_tuning(spark: SparkSession, t: Tuning) -> None:
    base = work_path(spark, "tuned_logistic_model")
    t.model.write().overwrite().save(f"{base}/pipeline")
    objective_table(spark, t).write.mode("overwrite").parquet(f"{base}/objective_history")
    training_roc_table(t).write.mode("overwrite").parquet(f"{base}/training_roc")


def objective_table(spark: SparkSession, t: Tuning) -> DataFrame:
    history = t.model.stages[-1].summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


def training_roc_table(t: Tuning) -> DataFrame:
    return metrics.roc_curve(scored(t.model, t.train)).withColumn("population", F.lit("training"))


def tuned_logistic_model(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Cross-validated accuracy per grid point; the best is refitted, kept, and scored on
    held-out rows (test accuracy) and on its training rows (exact AUC)."""
    t = tune(prepare(spark, tables_dir, seed), seed)
    _save_tuning(spark, t)
    test_acc = metrics.accuracy(t.model.transform(t.test)).first().accuracy
    train_auc = metrics.auc_value(scored(t.model, t.train))
    rows = [
        (r, e, t.mean(i), i == t.best, test_acc if i == t.best else None, train_auc if i == t.best else None)
        for i, (r, e) in enumerate(t.grid)
    ]
    return spark.createDataFrame(
        rows,
        "reg_param double, elastic_net_param double, mean_cv_accuracy double, is_best boolean, "
        "test_accuracy double, training_auc double",
    )


def tune_logistic_grid(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Per-fold and mean cross-validated accuracy of every grid point."""
    t = tune(prepare(spark, tables_dir, seed), seed)
    rows = [(r, e, [float(a) for a in t.fold_accuracy[i]], t.mean(i)) for i, (r, e) in enumerate(t.grid)]
    return spark.createDataFrame(
        rows, "reg_param double, elastic_net_param double, fold_accuracy array<double>, mean_cv_accuracy double"
    )


def objective_history(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Objective of the refitted best logistic model at the start and after each iteration."""
    return objective_table(spark, tune(prepare(spark, tables_dir, seed), seed))


def training_roc(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Exact ROC of the refitted best logistic model on its own training rows."""
    return training_roc_table(tune(prepare(spark, tables_dir, seed), seed)).orderBy("point")


def training_auc(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Exact area under the training-row ROC of the refitted best logistic model."""
    t = tune(prepare(spark, tables_dir, seed), seed)
    return metrics.roc_auc(scored(t.model, t.train)).withColumn("population", F.lit("training"))


# --- comparisons ----------------------------------------------------------------------------

def _three_models(spark: SparkSession, tables_dir: str, seed: int):
    p = prepare(spark, tables_dir, seed)
    forest = fit_forest(p, seed)
    enet = elastic_net_pipeline().fit(p.train)
    tuned = tune(p, seed)
    return p, forest, enet, tuned


def model_summary(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Kind and numbers of classes, features and trees of the three fitted classifiers."""
    _, forest, enet, tuned = _three_models(spark, tables_dir, seed)
    rows = []
    for name, model in [("random_forest", forest), ("logistic_elastic_net", enet), ("logistic_tuned", tuned.model)]:
        clf = model.stages[-1]
        is_forest = name == "random_forest"
        rows.append((
            name,
            "random_forest" if is_forest else "logistic_regression",
            clf.numClasses,
            clf.numFeatures,
            clf.getNumTrees if is_forest else None,
        ))
    return spark.createDataFrame(rows, "model string, kind string, num_classes int, num_features int, num_trees int")


def compare_models(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The forest, elastic-net and tuned logistic models on the same held-out rows."""
    p, forest, enet, tuned = _three_models(spark, tables_dir, seed)
    rows = []
    for name, model in [("random_forest", forest), ("logistic_elastic_net", enet), ("logistic_tuned", tuned.model)]:
        ev = evaluation(name, model, p.test)
        rows.append((name, ev["n_test"], ev["test_fraud_share"], ev["accuracy"], ev["test_error"], ev["auc"]))
    return spark.createDataFrame(
        rows, "model string, n_test bigint, test_fraud_share double, accuracy double, test_error double, auc double"
    )


def l2_predictions(p: Prepared) -> DataFrame:
    """``label`` and ``prediction`` of the test rows by an L2 logistic model (C = 1) whose Amount
    and Hour are standard scores of the training rows."""
    scaler = feat.fit_standard(p.train, ["Amount", "Hour"])
    names = [*V_COLUMNS, "Amount_scaled", "Hour_scaled"]
    fit = fit_many(feat.standardize(p.train, scaler), names, [ModelSpec(1.0)])[0]
    fraud = fit.probability(names) > 0.5
    return feat.standardize(p.test, scaler).select("label", fraud.cast("double").alias("prediction"))


def held_out_confusion(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Test rows by actual and predicted class for four classifiers fitted on the same rows."""
    p, forest, enet, tuned = _three_models(spark, tables_dir, seed)
    models = [("random_forest", forest), ("logistic_elastic_net", enet), ("logistic_tuned", tuned.model)]
    predicted = {name: model.transform(p.test).select("label", "prediction") for name, model in models}
    predicted["logistic_l2"] = l2_predictions(p)
    rows = []
    for name, test in predicted.items():
        n = {(int(r.label), int(r.prediction)): r["count"] for r in test.groupBy("label", "prediction").count().collect()}
        for actual in (0, 1):
            total = n.get((actual, 0), 0) + n.get((actual, 1), 0)
            for guess in (0, 1):
                found = n.get((actual, guess), 0)
                rows.append((name, actual, guess, found, found / total if total else None))
    return spark.createDataFrame(rows, "model string, actual int, predicted int, count bigint, share double")
