"""Insert-only merge of delivered batches into a persistent table keyed by txn_id.

A key not yet in the table is inserted once (copies within the batch collapse to one
row); a key already present is left as it is, because every copy of a transaction is
identical. Merging a batch twice, or batches in any order, gives the same table.

The new keys are found against the table's key column only, so the table's other columns
are never read. A batch of few keys is broadcast to find those that the table has, so the
table's keys are not shuffled; a larger one is joined on the key. The table is a folder of Parquet files and a merge
only appends files to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudscope.operators.enrich import dedupe
from fraudscope.operators.ordered import BROADCAST_ROWS
from fraudscope.session import cut_lineage


def read_table(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame | None:
    """The table at ``table_dir``, or None if nothing was merged into it yet."""
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def without_known_keys(rows: DataFrame, table: DataFrame | None, key: str = "txn_id") -> DataFrame:
    """The saved ``rows``, one per key, whose key the table lacks."""
    if table is None:
        return rows
    present = table.select(key)
    if rows.count() <= BROADCAST_ROWS:
        present = present.join(F.broadcast(rows.select(key)), key, "left_semi").distinct()
    return rows.join(present, key, "left_anti").select(rows.columns)


def merge_new_keys(spark: SparkSession, table_dir: str, batch: DataFrame, key: str = "txn_id") -> None:
    """Append the batch's rows whose key is not yet in the table.

    The table's files are listed when it is read, before the append starts, so the
    anti join sees the table as it was before this merge.
    """
    fresh = cut_lineage(dedupe(batch, key))
    fresh = without_known_keys(fresh, read_table(spark, table_dir, batch.schema), key)
    fresh.write.mode("append").parquet(table_dir)
