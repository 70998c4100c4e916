"""Declared schemas and column lists shared by every job.

Every read in this library passes one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 anonymised components, in stored order.
V_COLUMNS: list[str] = [f"V{i}" for i in range(1, 29)]

# Numeric columns profiled by the summaries, in stored order.
NUMERIC_COLUMNS: list[str] = ["Time", *V_COLUMNS, "Amount", "Class"]

# Features used by the correlation and per-class profiles.
PROFILE_FEATURES: list[str] = ["Time", *V_COLUMNS, "Amount", "Hour"]

# Model features in the order of the second-stage job: V1..V28, Amount, Hour.
MODEL_FEATURES: list[str] = [*V_COLUMNS, "Amount", "Hour"]

# Columns that must be present (not NULL, not NaN) for a row to be used by a model.
REQUIRED_FOR_MODEL: list[str] = ["Amount", *V_COLUMNS]

TXN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("Time", T.DoubleType()),
        *[T.StructField(v, T.DoubleType()) for v in V_COLUMNS],
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Class", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TXN_COLUMNS: list[str] = TXN_SCHEMA.fieldNames()

ENRICHED_SCHEMA = T.StructType(
    [
        *TXN_SCHEMA.fields,
        T.StructField("Hour", T.IntegerType()),
        T.StructField("AmountBin", T.StringType()),
    ]
)

ENRICHED_COLUMNS: list[str] = ENRICHED_SCHEMA.fieldNames()

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

AMOUNT_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("scheme", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)

# Field names of one record in a delivered CSV export, in file order.
FEED_RECORD_FIELDS: list[str] = ["txn_id", "card_id", "Time", *V_COLUMNS, "Amount", "Class"]

# Header line of a delivered CSV export: every field name double-quoted, comma separated.
FEED_HEADER: str = ",".join(f'"{name}"' for name in FEED_RECORD_FIELDS)

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("Time", T.DoubleType()),
        *[T.StructField(v, T.DoubleType()) for v in V_COLUMNS],
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Class", T.IntegerType()),
    ]
)
