"""Row-level enrichment and cleaning of transaction records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import amount_bin, hour_of_day


def with_hour(df: DataFrame, time: str = "Time", out: str = "Hour") -> DataFrame:
    return df.withColumn(out, hour_of_day(time))


def enrich(df: DataFrame) -> DataFrame:
    """Add ``Hour`` (clock hour of ``Time``) and ``AmountBin`` (right-closed report bin)."""
    return df.withColumn("Hour", hour_of_day("Time")).withColumn("AmountBin", amount_bin("Amount"))


def dedupe(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per key.

    Re-delivered copies are identical, so any kept row is the same. Spark plans this as a
    partial and a final aggregate on the key, so even a key holding a large share of the
    rows is collapsed on the map side before the shuffle.
    """
    return df.dropDuplicates([key])
