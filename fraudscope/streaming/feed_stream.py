"""Streaming ingest of export files as they land.

The landing folder is read as a stream of lines. A micro-batch takes the files that have landed
since the last one, up to a number of bytes, so a backlog of many small files needs few
micro-batches; each file is cut into byte-range splits. Inside ``foreachBatch`` the micro-batch's lines are
numbered per file, classified once and written twice: accepted
records and quarantined lines, each into a folder named by the batch id. A batch that is
replayed after a failure overwrites its own folders, so the outputs hold every file
exactly once, and the checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators import feed
from fraudscope.sources.text_files import number_lines, split_lines_stream, with_scan_position

# Text taken by one micro-batch, at least one file.
BATCH_BYTES = 4 << 30


@dataclass
class FeedStreamJob:
    landing_dir: str
    output_dir: str
    bytes_per_batch: int = BATCH_BYTES

    @property
    def checkpoint(self) -> str:
        return f"{self.output_dir}/_checkpoint"

    @property
    def accepted_dir(self) -> str:
        return f"{self.output_dir}/accepted"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.output_dir}/quarantine"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify(number_lines(with_scan_position(batch))).persist()
        try:
            feed.accepted_records(classified).write.mode("overwrite").parquet(f"{self.accepted_dir}/batch={batch_id}")
            feed.quarantined(classified).write.mode("overwrite").parquet(f"{self.quarantine_dir}/batch={batch_id}")
        finally:
            classified.unpersist()

    def start(self, spark: SparkSession, available_now: bool = False, processing_time: str = "1 minute"):
        """Start the stream; with ``available_now`` it processes what has landed and stops."""
        lines = split_lines_stream(spark, self.landing_dir, self.bytes_per_batch)
        writer = lines.writeStream.foreachBatch(self._write_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, spark: SparkSession) -> None:
        """Process every file landed so far, resuming from the checkpoint, then stop."""
        self.start(spark, available_now=True).awaitTermination()

    def accepted(self, spark: SparkSession) -> DataFrame:
        return _read_batches(spark, self.accepted_dir)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return _read_batches(spark, self.quarantine_dir)


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(folder)
    return df.drop("batch")
