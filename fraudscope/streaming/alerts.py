"""Fraud alerts on export files as they land.

Every micro-batch's lines are checked like those of the batch ingest, and the accepted records
are scored with a model that was fitted and kept before. A transaction is judged once, by its
first accepted line; later deliveries of it, also corrected ones, neither raise nor withdraw an
alert. Two tables grow by appending: the alerts, and the txn_ids judged so far.

Alerts are written before the txn_ids they came from. If a run stops in between, the micro-batch
comes again and its transactions are judged again; alerts that were written stay as they are, and
missing ones are added. So a stop at any point neither loses nor repeats an alert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.operators import feed
from fraudscope.operators.enrich import with_hour
from fraudscope.operators.merge import merge_new_keys, read_table, without_known_keys
from fraudscope.plans.balanced_model import KeptLogistic
from fraudscope.plans.feed import first_records
from fraudscope.schema import FEED_RECORD_SCHEMA
from fraudscope.session import cut_lineage
from fraudscope.sources.text_files import number_lines, split_lines_stream, with_scan_position

ALERT_SCHEMA = T.StructType(
    [FEED_RECORD_SCHEMA[c] for c in ("txn_id", "card_id", "file_name", "line_no", "Time", "Amount")]
    + [T.StructField("fraud_probability", T.DoubleType())]
)


@dataclass
class FraudAlertJob:
    """Alerts for the files in ``landing_dir``, which must land in the order of their names.

    Files that land together are read together, so their order among each other doesn't matter.
    """

    landing_dir: str
    output_dir: str
    model: KeptLogistic
    threshold: float = 0.5

    @property
    def checkpoint(self) -> str:
        return f"{self.output_dir}/_checkpoint"

    @property
    def alerts_dir(self) -> str:
        return f"{self.output_dir}/alerts"

    @property
    def judged_dir(self) -> str:
        return f"{self.output_dir}/judged"

    def _judge_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = feed.accepted_records(feed.classify(number_lines(with_scan_position(batch))))
        scored = with_hour(first_records(records)).withColumn("fraud_probability", self.model.probability())
        first = cut_lineage(scored.select(*ALERT_SCHEMA.fieldNames()))
        new = cut_lineage(without_known_keys(first, read_table(spark, self.judged_dir, "txn_id bigint")))
        merge_new_keys(spark, self.alerts_dir, new.filter(F.col("fraud_probability") > self.threshold))
        merge_new_keys(spark, self.judged_dir, new.select("txn_id"))

    def start(self, spark: SparkSession, available_now: bool = False, processing_time: str = "1 minute"):
        """Start the stream; with ``available_now`` it processes what has landed and stops."""
        lines = split_lines_stream(spark, self.landing_dir)
        writer = lines.writeStream.foreachBatch(self._judge_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, spark: SparkSession) -> None:
        """Judge every file landed so far, resuming from the checkpoint, then stop."""
        self.start(spark, available_now=True).awaitTermination()

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts raised so far, one row per txn_id."""
        found = read_table(spark, self.alerts_dir, ALERT_SCHEMA)
        return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found
