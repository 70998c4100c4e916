"""Exact split sizes, independent draws of copies, hostile feed lines, deliveries in many files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import feed, sampling
from fraudscope.sources.tables import card_txns
from fraudscope.sources.text_files import read_lines


@pytest.mark.parametrize("n", [90, 360, 360_000])
def test_exact_split_rounds_down_exactly(spark, n):
    parts = sampling.exact_split(spark.range(n).withColumnRenamed("id", "txn_id"))
    assert parts.filter("split = 'train'").count() == n * 7 // 10


def test_copies_are_drawn_apart(spark):
    rows = spark.range(400).selectExpr("id div 2 AS txn_id", "0 AS Class")
    kept = sampling.stratified_sample(rows, {0: 0.5}).groupBy("txn_id").count()
    assert kept.filter("count = 1").count() > 50


def test_lines_full_of_quotes_and_carriage_returns(spark):
    record = ",".join(["1", "2", *["0.5"] * 30, '"0"'])
    lines = ['"a,b"' * 200_000, record + "\r", record + "\r\r", record.replace('"0"', '"0"\r') + "\r"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    assert [r.outcome for r in feed.classify(df).orderBy("line_no").collect()] == [
        "rejected", "accepted", "rejected", "rejected"
    ]


def test_file_names_that_look_like_numbers(spark, tmp_path):
    (tmp_path / "file_name=0007").mkdir()
    (tmp_path / "file_name=0007" / "part.txt").write_text("a\nb\n")
    assert {r.file_name for r in read_lines(spark, str(tmp_path)).collect()} == {"0007"}
