"""Source divergence, fingerprints and rearranged texts against SQL, brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import re

import duckdb
import numpy as np
import pytest
import zstandard

from fraudscope.llm import fill_in_middle, fingerprints, source_divergence

ODD = [(None, None), (None, "lone"), (900, ""), (901, None), (902, " \t"), (903, "one"), (903, "one")]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def divergence_by_sql(table: str) -> list[tuple]:
    with duckdb.connect() as con:
        con.sql(f"CREATE VIEW documents AS SELECT * FROM {table}")
        return con.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_divergence_matches_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = source_divergence.corpus_divergence(spark, tables).collect()
    assert sorted(map(tuple, got)) == sorted(divergence_by_sql(f"'{tables}/documents.parquet'"))


def test_source_divergence_of_odd_texts(spark, tmp_path, monkeypatch):
    # Made up: a source without terms, null sources, ties, terms beyond ASCII, many sources, one long text.
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", 4)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 64)
    rows = [(i, f"Ab aB {'É' * (i % 3)}x b{'c' * (i % 5)} 日本", ["en", None][i % 2], f"s{i % 9}") for i in range(400)]
    rows += [(400, "12 !", "en", "mute"), (401, None, "en", None), (402, "ab " * 5000 + "z" * 500, "en", "s1"), (403, "ab", "xx", "few"), (404, "", "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    path = str(tmp_path / "docs")
    docs.write.parquet(path)
    got = source_divergence.source_divergence(spark.read.parquet(path)).collect()
    assert sorted(map(tuple, got)) == sorted(divergence_by_sql(f"'{path}/*.parquet'"))
    assert {r.source for r in got if r.lang == "en" and r.part == "pair"} >= {"mute", ""}
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_fingerprints_follow_edits(make_docs, words):
    rows = [(i, "\n".join(words(3 + i % 40) for _ in range(1 + i % 7))) for i in range(0, 600, 2)]
    rows += [(1001, rows[5][1]), (1002, "\n".join(reversed(rows[5][1].split("\n")))), (1003, words(40_000)), (1004, "ü😀\n\n" * 9), *ODD]
    docs = make_docs(rows)
    got = fingerprints.fingerprinted(docs).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    expected = []
    for (doc_id, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        text, half = text or "", len(text or "") // 2
        expected.append((doc_id, len(text), sha256(text[: len(text) - half] + (after or "")[:half])))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:3]) for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1001].fingerprint == by_id[1002].fingerprint == by_id[rows[5][0]].fingerprint
    assert len({r.fingerprint for r in got}) == len({tuple(sorted((t or "").split("\n"))) for _, t in rows})
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in got) and by_id[900].near_edited == 1
    long = [r for r in got if r.n_chars > 500]
    assert np.mean([r.near_edited for r in long]) > 0.4 and np.mean([r.near_next for r in long]) < 0.15
    assert fingerprints.fingerprinted(make_docs([])).count() == 0


def test_updated_fingerprint_equals_a_new_one(spark, words):
    rows = [(f"{words(9)}\n{words(5)}", words(30), words(4)) for _ in range(20)] + [("", "a b. " * 40_000, "")]
    texts = spark.createDataFrame(rows, "a string, b string, c string")
    prints = texts.select(
        fingerprints.fingerprint("concat_ws('\\n', a, b)").alias("old"), fingerprints.fingerprint("b").alias("b"),
        fingerprints.fingerprint("c").alias("c"), fingerprints.fingerprint("concat_ws('\\n', c, a)").alias("new"),
    )
    less = prints.withColumn("rest", fingerprints.removed("old", "b"))
    assert less.withColumn("got", fingerprints.added("rest", "c")).filter("got <> new").count() == 0


def test_rearranged_texts_match_brute_force_and_can_be_restored(make_docs, words):
    rows = [(i, "\t ".join([words(i), " Ünï😀 ", "\n", words(3)]) + " " * (i % 3)) for i in range(200)]
    rows += [(300, "a <P> b"), (301, words(20_000)), (302, "x" * 5000), (303, " " * 3000), (304, "<" * 50 + " P> <S"), *ODD]
    got = fill_in_middle.fill_in_middle(make_docs(rows), frame_bytes=256).collect()
    expected = []
    for doc_id, text in rows:
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        draws = sha256(f"42:{'' if doc_id is None else doc_id}")
        h1, h2, h3, h4 = (int(draws[k : k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            expected.append((doc_id, len(units), "plain", None, None, sha256(text), sha256(text)))
            continue
        form = "spm" if h4 % 100 < 80 else "psm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected.append((doc_id, len(units), form, len(prefix), len(middle), sha256(output), sha256(text)))
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(str, expected)) == sorted(str(tuple(r[c] for c in columns)) for r in got)
    assert {"plain", "spm", "psm"} == {r.form for r in got}
    for r in got:
        whole = zstandard.ZstdDecompressor().stream_reader(b"".join(r.output), read_across_frames=True).read()
        assert hashlib.sha256(whole).hexdigest() == r.output_sha256
    assert fill_in_middle.fill_in_middle(make_docs([])).count() == 0
