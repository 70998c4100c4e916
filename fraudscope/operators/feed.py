"""Checks and typed parsing of delivered CSV export lines.

Every line is put in exactly one class: a header, an empty line, an accepted record or
a rejected line (with the reason of its first failed check). All checks are built-in
column expressions over the line text, so they run inside whole-stage code generation
and scale with the lines, never with a file or a key.

Record rules: after removing one trailing carriage return the line must split into
exactly 33 comma-separated fields, where commas between double quotes do not split and
quotes must balance. Each field is trimmed of spaces and of one pair of outer quotes
(a doubled quote inside stands for one). txn_id and card_id must be integers; Time,
V1..V28 and Amount decimal numbers or the text NaN; Amount may also be empty (NULL);
Class must be 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.schema import FEED_HEADER, FEED_RECORD_FIELDS, FEED_RECORD_SCHEMA, V_COLUMNS

BYTE_ORDER_MARK = "\ufeff"

# Stands for a comma between quotes while a line is split.
_HELD_COMMA = "\x01"

_TRAILING_CR = r"\r\z"
_BLANK = r"^ *\r? *\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

HEADER, EMPTY, ACCEPTED, REJECTED = "header", "empty", "accepted", "rejected"

NUMERIC_FIELDS = ["Time", *V_COLUMNS]


def _sql(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# One field: trimmed of spaces and of one pair of outer quotes, a doubled quote inside
# standing for one. ``x`` is the raw field inside the lambda of ``transform``.
_UNQUOTE = (
    "trim(CASE WHEN trim(x) RLIKE " + _sql(r'(?s)^".*"\z')
    + " THEN regexp_replace(regexp_extract(trim(x), " + _sql(r'(?s)^"(.*)"\z') + ", 1), " + _sql('""') + ", " + _sql('"') + ")"
    + " ELSE trim(x) END)"
)


def _field(name: str) -> str:
    return f"try_element_at(_fields, {FEED_RECORD_FIELDS.index(name) + 1})"


def _decimal(text: str, allow_empty: bool = False) -> tuple[str, str]:
    ok = f"({text} RLIKE {_sql(_DECIMAL)} OR {text} = 'NaN')"
    value = f"CASE WHEN {ok} THEN try_cast({text} AS DOUBLE) END"
    if allow_empty:
        ok = f"({ok} OR {text} = '')"
    return ok, value


def classify(lines: DataFrame) -> DataFrame:
    """Add ``outcome`` (header / empty / accepted / rejected), ``reason`` for rejected
    lines, and the typed record fields (NULL unless accepted).

    The work is laid out as projections so that each expensive step runs once per line:
    the split into fields, then every field's check and typed value, then the reason and
    outcome from those. Catalyst keeps a projection apart from the next when its
    expensive columns are used more than once, so nothing is evaluated twice. The
    expressions are written as SQL text, one string per column, so the plan of about a
    hundred columns is built in a few calls rather than thousands of small ones.

    The results leave through ``inline``. A later filter on them, as for accepted lines, would
    otherwise move below the projections and repeat the split for every field it checks.
    """
    original = [f"`{c}`" for c in lines.columns]
    body = f"regexp_replace(line, {_sql(_TRAILING_CR)}, '')"
    quotes = f"length({body}) - length(regexp_replace({body}, '\"', ''))"
    # Every second piece between quotes is quoted text, whose commas are held back. Only a line
    # with a quote needs this; the rest split on every comma.
    held = _sql(_HELD_COMMA)
    parts = (
        f"CASE WHEN contains({body}, '\"') THEN transform(split(array_join(transform(split({body}, '\"', -1),"
        f" (p, i) -> if(i % 2 = 1, replace(p, ',', {held}), p)), '\"'), ',', -1), p -> replace(p, {held}, ','))"
        f" ELSE split({body}, ',', -1) END"
    )
    split = lines.selectExpr(
        *original,
        f"trim(regexp_replace(line, {_sql('^' + BYTE_ORDER_MARK)}, '')) = {_sql(FEED_HEADER)} AS _is_header",
        f"line RLIKE {_sql(_BLANK)} AS _is_empty",
        f"({quotes}) % 2 = 0 AS _balanced",
        f"transform({parts}, x -> {_UNQUOTE}) AS _fields",
    )

    checks: list[tuple[str, str]] = [
        ("unbalanced_quotes", "_balanced"),
        ("field_count", f"size(_fields) = {len(FEED_RECORD_FIELDS)}"),
    ]
    values: dict[str, str] = {}
    for name in ("txn_id", "card_id"):
        text = _field(name)
        value = f"CASE WHEN {text} RLIKE {_sql(_INTEGER)} THEN try_cast({text} AS BIGINT) END"
        checks.append((f"bad_{name}", f"({value}) IS NOT NULL"))
        values[name] = value
    for name in NUMERIC_FIELDS:
        ok, value = _decimal(_field(name))
        checks.append((f"bad_{name}", ok))
        values[name] = value
    ok, value = _decimal(_field("Amount"), allow_empty=True)
    checks.append(("bad_Amount", ok))
    values["Amount"] = value
    klass = _field("Class")
    checks.append(("bad_Class", f"{klass} IN ('0', '1')"))
    values["Class"] = f"try_cast({klass} AS INT)"

    checked = split.selectExpr(
        *original,
        "_is_header",
        "_is_empty",
        *[f"coalesce({ok}, false) AS _ok_{name}" for name, ok in checks],
        *[f"{value} AS _value_{name}" for name, value in values.items()],
    )

    # The reason is the first failed check in the order above.
    reason = "CASE " + " ".join(f"WHEN NOT _ok_{name} THEN '{name}'" for name, _ in checks) + " END"
    outcome = (
        f"CASE WHEN _is_header THEN '{HEADER}' WHEN _is_empty THEN '{EMPTY}'"
        f" WHEN ({reason}) IS NULL THEN '{ACCEPTED}' ELSE '{REJECTED}' END"
    )
    staged = checked.selectExpr("*", f"{outcome} AS outcome")
    typed = [
        f"CAST(CASE WHEN outcome = '{ACCEPTED}' THEN _value_{f.name} END AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in FEED_RECORD_SCHEMA.fields
        if f.name not in ("file_name", "line_no")
    ]
    reasons = f"CASE WHEN outcome = '{REJECTED}' THEN {reason} END AS reason"
    return staged.selectExpr(*original, f"inline(array(struct(outcome, {', '.join([reasons, *typed])})))")


def accepted_records(classified: DataFrame) -> DataFrame:
    """The typed rows of accepted lines, in the declared record schema."""
    return classified.filter(F.col("outcome") == F.lit(ACCEPTED)).select(*FEED_RECORD_SCHEMA.fieldNames())


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected lines with file_name, line_no, text and reason."""
    return classified.filter(F.col("outcome") == F.lit(REJECTED)).select(
        "file_name", "line_no", F.col("line").alias("text"), "reason"
    )


def quality_counts(classified: DataFrame) -> DataFrame:
    """Per file: all lines, each class of line, and accepted lines repeating an earlier
    accepted txn_id of the same file (n copies count n - 1).

    Both aggregates combine on the map side, so a file or a txn_id with very many lines
    is reduced before the shuffle.
    """
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("outcome") == F.lit(HEADER)).alias("header_lines"),
        F.count_if(F.col("outcome") == F.lit(EMPTY)).alias("empty_lines"),
        F.count_if(F.col("outcome") == F.lit(ACCEPTED)).alias("accepted_lines"),
        F.count_if(F.col("outcome") == F.lit(REJECTED)).alias("rejected_lines"),
    )
    repeats = (
        classified.filter(F.col("outcome") == F.lit(ACCEPTED))
        .groupBy("file_name", "txn_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("n") - 1).alias("repeated_records"))
    )
    return per_file.join(repeats, "file_name", "left").select(
        "file_name",
        *[F.col(c).cast("bigint").alias(c) for c in ("total_lines", "header_lines", "empty_lines", "accepted_lines", "rejected_lines")],
        F.coalesce(F.col("repeated_records"), F.lit(0)).cast("bigint").alias("repeated_records"),
    )
