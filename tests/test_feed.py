"""Feed checks agree with a plain-Python reading of the same rules, line by line."""

from __future__ import annotations

import math
import os
import re
import tempfile

import pytest

from fraudscope.operators import feed
from fraudscope.plans import feed as feed_plans
from fraudscope.schema import FEED_HEADER, FEED_RECORD_FIELDS
from fraudscope.sources.tables import feed_lines
from fraudscope.sources.text_files import read_lines

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _split(body: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _clean(f: str) -> str:
    f = f.strip(" ")
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].replace('""', '"').strip(" ")
    return f


def _number(text: str, allow_empty: bool = False):
    if text == "NaN":
        return True, math.nan
    if allow_empty and text == "":
        return True, None
    if _DEC.fullmatch(text):
        return True, float(text)
    return False, None


def expected_outcome(line: str):
    """(outcome, reason, values) by the feed rules."""
    if (line[1:] if line.startswith("\ufeff") else line).strip(" ") == FEED_HEADER:
        return "header", None, None
    if re.fullmatch(" *\r? *", line):
        return "empty", None, None
    body = line[:-1] if line.endswith("\r") else line
    if body.count('"') % 2:
        return "rejected", "unbalanced_quotes", None
    fields = [_clean(f) for f in _split(body)]
    if len(fields) != len(FEED_RECORD_FIELDS):
        return "rejected", "field_count", None
    rec = dict(zip(FEED_RECORD_FIELDS, fields))
    values = {}
    for name in ("txn_id", "card_id"):
        t = rec[name]
        if not _INT.fullmatch(t) or not -(2**63) <= int(t) < 2**63:
            return "rejected", f"bad_{name}", None
        values[name] = int(t)
    for name in FEED_RECORD_FIELDS[2:-2]:
        ok, v = _number(rec[name])
        if not ok:
            return "rejected", f"bad_{name}", None
        values[name] = v
    ok, v = _number(rec["Amount"], allow_empty=True)
    if not ok:
        return "rejected", "bad_Amount", None
    values["Amount"] = v
    if rec["Class"] not in ("0", "1"):
        return "rejected", "bad_Class", None
    values["Class"] = int(rec["Class"])
    return "accepted", None, values


def _good(i: int, amount: str = "12.5", klass: str = '"0"', v5: str = "0.25") -> str:
    vs = [str(0.1 * k) for k in range(1, 29)]
    vs[4] = v5
    return ",".join([str(1000 + i), "42", "3600.0", *vs, amount, klass])


# Made-up lines covering each accepted and rejected form of a delivered export.
MADE_UP = [
    FEED_HEADER,
    "\ufeff" + FEED_HEADER,
    "  " + FEED_HEADER + " ",
    FEED_HEADER + "\r",
    "",
    "   ",
    "\r",
    _good(1),
    _good(2) + "\r",
    _good(3, amount=""),
    _good(4, amount="NaN"),
    _good(5, v5="NaN"),
    _good(6, amount='"1,234.50"'),
    _good(7, amount=" 7.1234 "),
    _good(8, klass='"2"'),
    _good(9, klass='""'),
    _good(10, klass='"fraud"'),
    _good(11, klass='"-1"'),
    _good(12, klass=" \"1\" "),
    _good(13, v5="n/a"),
    _good(14, v5="#VALUE!"),
    _good(15, v5="1.2.3"),
    _good(16, v5="--"),
    _good(17).replace("3600.0", "27.5000h"),
    _good(18) + ',"a free text field, with commas and ""quotes"" – naïve"',
    ",".join(_good(19).split(",")[:20]),
    _good(20).replace("42", "99999999999999999999", 1),
    _good(21, v5='"0.5'),
    _good(22, v5="1e-3"),
    _good(23, v5="+.5"),
    _good(24, v5="Infinity"),
    _good(1),
]


@pytest.fixture(scope="module")
def made_up_lines(spark):
    rows = [("made_up.csv", i + 1, line) for i, line in enumerate(MADE_UP)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _check(classified_rows, lines):
    by_key = {(r.file_name, r.line_no): r for r in classified_rows}
    assert len(by_key) == len(lines)
    for name, no, line in lines:
        got = by_key[(name, no)]
        outcome, reason, values = expected_outcome(line)
        assert (got.outcome, got.reason) == (outcome, reason), (no, line[:80])
        if outcome == "accepted":
            for key, want in values.items():
                have = got[key]
                if isinstance(want, float) and math.isnan(want):
                    assert have is not None and math.isnan(have)
                else:
                    assert have == want, (no, key)
        else:
            assert all(got[k] is None for k in FEED_RECORD_FIELDS)


def test_made_up_lines(spark, made_up_lines):
    rows = feed.classify(made_up_lines).collect()
    _check(rows, [(r.file_name, r.line_no, r.line) for r in made_up_lines.collect()])
    outcomes = {r.line_no: r.outcome for r in rows}
    assert [outcomes[n] for n in (9, 10, 11, 14, 19, 13, 24, 25)] == ["accepted"] * 5 + ["rejected"] * 3


def test_accepted_lines_are_split_once(spark, made_up_lines):
    plan = feed.accepted_records(feed.classify(made_up_lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_join") == 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_table_lines(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = feed_lines(spark, folder)
    _check(feed.classify(lines).collect(), [(r.file_name, r.line_no, r.line) for r in lines.collect()])


def _write_files(root: str, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def test_files_read_back_line_by_line_and_ingest(spark):
    root = tempfile.mkdtemp(prefix="feed-landing-")
    files = {
        "landing/a.csv": MADE_UP,
        "landing/b.csv": ["\ufeff" + FEED_HEADER, _good(100), "", _good(100), _good(101, klass='"x"'), ""],
    }
    _write_files(root, files)
    lines = read_lines(spark, root)
    got = sorted((os.path.relpath(r.file_name.replace("file:", ""), root), r.line_no, r.line) for r in lines.collect())
    want = sorted((name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls))
    assert got == want
    quarantine = tempfile.mkdtemp(prefix="feed-quarantine-") + "/q"
    accepted = feed_plans.ingest_files(spark, root, quarantine)
    bad = spark.read.parquet(quarantine)
    assert bad.columns == ["file_name", "line_no", "text", "reason"]
    expected = [expected_outcome(line)[0] for ls in files.values() for line in ls]
    assert accepted.count() == expected.count("accepted")
    assert bad.count() == expected.count("rejected")
    assert accepted.columns == ["file_name", "line_no", *FEED_RECORD_FIELDS]


def test_quality_report_counts(spark, made_up_lines):
    lines = made_up_lines.unionByName(
        made_up_lines.selectExpr("'other.csv' AS file_name", "line_no", "line")
    )
    rows = {r.file_name: r for r in feed.quality_counts(feed.classify(lines)).collect()}
    outcomes = [expected_outcome(line) for line in MADE_UP]
    ids = [v["txn_id"] for o, _, v in outcomes if o == "accepted"]
    for name in ("made_up.csv", "other.csv"):
        r = rows[name]
        assert r.total_lines == len(MADE_UP)
        assert r.header_lines == sum(o == "header" for o, _, _ in outcomes)
        assert r.empty_lines == sum(o == "empty" for o, _, _ in outcomes)
        assert r.accepted_lines == len(ids)
        assert r.rejected_lines == sum(o == "rejected" for o, _, _ in outcomes)
        assert r.header_lines + r.empty_lines + r.accepted_lines + r.rejected_lines == r.total_lines
        assert r.repeated_records == len(ids) - len(set(ids))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quality_report_on_tables(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    report = feed_plans.feed_quality_report(spark, folder)
    assert [f.dataType.simpleString() for f in report.schema.fields] == ["string"] + ["bigint"] * 6
    lines = feed_lines(spark, folder).collect()
    for r in report.collect():
        mine = [line.line for line in lines if line.file_name == r.file_name]
        outs = [expected_outcome(x) for x in mine]
        ids = [v["txn_id"] for o, _, v in outs if o == "accepted"]
        assert r.total_lines == len(mine)
        assert r.accepted_lines == len(ids)
        assert r.repeated_records == len(ids) - len(set(ids))
