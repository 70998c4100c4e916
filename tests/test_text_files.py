"""Physical lines of delivered files: exact numbering across splits and odd file shapes."""

from __future__ import annotations

import os
import tempfile

from fraudscope.sources.text_files import read_lines

BOM = "﻿"

# Made-up file contents covering the shapes a delivery can take.
ODD_FILES = {
    "a.csv": BOM + "h1,h2\r\n1,2\n\n  \n3,4\n",
    "b.csv": "",
    "c.csv": "\n",
    "d.csv": "no separator at the end",
    "e.csv": BOM,
    "f.csv": BOM + "x\ny",
    "g.csv": "".join(f"{i},row {i} éè,{'z' * (i % 7)}\n" for i in range(300)),
    "sub/h.csv": "\r\n\r\n" + "last\r",
}


def _expected(files: dict[str, str]) -> list[tuple[str, int, str]]:
    out = []
    for name, text in files.items():
        if text in ("", BOM):  # a mark alone is no content: no lines
            continue
        body = text[:-1] if text.endswith("\n") else text
        out += [(name, i + 1, line) for i, line in enumerate(body.split("\n"))]
    return sorted(out)


def _write(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="text-files-")
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return root


def _got(spark, root: str) -> list[tuple[str, int, str]]:
    rows = read_lines(spark, root).collect()
    return sorted((os.path.relpath(r.file_name.replace("file:", ""), root), r.line_no, r.line) for r in rows)


def test_odd_files_read_as_delivered(spark):
    root = _write(ODD_FILES)
    assert _got(spark, root) == _expected(ODD_FILES)


def test_numbering_exact_when_files_span_many_splits(spark):
    root = _write(ODD_FILES)
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert _got(spark, root) == _expected(ODD_FILES)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
