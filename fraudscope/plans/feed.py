"""Feed jobs: ingest delivered CSV export files, report their quality, score their records.

Delivered files are read as lines over byte-range splits and numbered per file (see
``sources.text_files``); each line is classified by ``operators.feed``. Accepted records
are typed with the declared record schema; rejected lines go to a quarantine table with
their reason. Accepted, rejected, header and empty lines together are all the lines.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import all_present, hour_of_day
from fraudscope.operators import feed
from fraudscope.operators.drift import stability_index
from fraudscope.operators.enrich import dedupe, with_hour
from fraudscope.plans.pipelines import FOREST_MODEL_PATH, forest_fraud_model
from fraudscope.schema import MODEL_FEATURES, REQUIRED_FOR_MODEL
from fraudscope.session import cut_lineage, work_path
from fraudscope.sources.tables import card_txns, feed_lines
from fraudscope.sources.text_files import read_lines


def ingest_files(spark: SparkSession, landing_dir: str, quarantine_dir: str) -> DataFrame:
    """Accepted records of every file under ``landing_dir``; rejected lines are written
    to ``quarantine_dir`` (file_name, line_no, text, reason).

    The classified lines are written once (accepted and rejected rows side by side) and
    both outputs are read from that copy, so the files are parsed a single time.
    """
    classified = feed.classify(read_lines(spark, landing_dir))
    staged = work_path(spark, "feed_classified", fresh=True)
    classified.write.parquet(staged)
    kept = spark.read.parquet(staged)
    feed.quarantined(kept).write.mode("overwrite").parquet(quarantine_dir)
    return feed.accepted_records(kept)



def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: all lines, headers, empty, accepted and rejected lines, and
    accepted lines repeating an earlier txn_id of the file."""
    return feed.quality_counts(feed.classify(feed_lines(spark, tables_dir)))


def first_records(records: DataFrame) -> DataFrame:
    """The first record of every txn_id, by file_name and line_no."""
    values = [c for c in records.columns if c != "txn_id"]
    first = F.min_by(F.struct(*values), F.struct("file_name", "line_no"))
    return records.groupBy("txn_id").agg(first.alias("first")).select("txn_id", "first.*")


def feed_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far newly delivered records have drifted from the known transactions, per feature."""
    new = first_records(feed.accepted_records(feed.classify(feed_lines(spark, tables_dir))))
    known, new = (
        cut_lineage(with_hour(rows).select(*MODEL_FEATURES)) for rows in (dedupe(card_txns(spark, tables_dir)), new)
    )
    return stability_index(known, new, MODEL_FEATURES)


def score_records(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Fraud probability and predicted class of each record with complete model inputs;
    the other records are kept with NULL probability and prediction."""
    with_hour = records.withColumn("Hour", hour_of_day("Time"))
    complete = all_present(REQUIRED_FOR_MODEL) & F.col("Hour").isNotNull()
    keys = ["file_name", "line_no", "txn_id", "Class"]
    scored = (
        model.transform(with_hour.filter(complete))
        .withColumn("fraud_probability", vector_to_array("probability")[1])
        .select(*keys, "fraud_probability")
    )
    unscored = with_hour.filter(~complete).select(*keys, F.lit(None).cast("double").alias("fraud_probability"))
    out = scored.unionByName(unscored)
    prediction = F.when(F.col("fraud_probability").isNotNull(), (F.col("fraud_probability") > 0.5).cast("int"))
    return out.withColumn("prediction", prediction)


def forest_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The forest pipeline of the third stage, fitted on card_txns and kept by that job."""
    forest_fraud_model(spark, tables_dir).collect()
    return PipelineModel.load(work_path(spark, FOREST_MODEL_PATH))
