"""Readers for the Parquet tables of a data folder, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.columns import interval_index
from fraudscope.schema import AMOUNT_BANDS_SCHEMA, FEED_LINES_SCHEMA, TXN_SCHEMA

# Largest band table accepted when turning bands into a CASE expression.
MAX_BANDS = 1000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered transaction records, repeated copies included, in stored order."""
    return read_parquet(spark, table_path(tables_dir, "card_txns"), TXN_SCHEMA)


def stored_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same records with the column names, types and order of the file itself, to profile it."""
    return spark.read.parquet(table_path(tables_dir, "card_txns"))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of delivered CSV export files."""
    return read_parquet(spark, table_path(tables_dir, "txn_feed_lines"), FEED_LINES_SCHEMA)


def amount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed amount bands used by reports; does not grow with the data."""
    return read_parquet(spark, table_path(tables_dir, "amount_bands"), AMOUNT_BANDS_SCHEMA)


def band_rows(bands: DataFrame, scheme: str) -> list[tuple[int, str, float | None, float | None]]:
    """The (ordinal, label, lo, hi) rows of one scheme, checked to be a small table."""
    rows = (
        bands.filter(F.col("scheme") == scheme)
        .select("ordinal", "label", "lo", "hi")
        .limit(MAX_BANDS + 1)
        .collect()
    )
    if len(rows) > MAX_BANDS:
        raise ValueError(f"band scheme {scheme!r} has more than {MAX_BANDS} rows")
    return sorted((int(r.ordinal), r.label, r.lo, r.hi) for r in rows)


def band_columns(bands: DataFrame, scheme: str, amount: str = "Amount"):
    """(ordinal, label) Columns placing ``amount`` in the scheme's (lo, hi] bands."""
    return interval_index(amount, band_rows(bands, scheme))
