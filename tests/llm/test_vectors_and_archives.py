"""Vector search and links against brute force; web archives as a round trip in small splits."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from fraudscope.llm import vector_links, vector_search, warc

COLUMNS = "vec_id long, embedding array<double>, n int, cell int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((80, 32))
    rows = [c + rng.standard_normal(32) * rng.uniform(0, 0.6) for c in centres for _ in range(12)]
    rows += [centres[0] + rng.standard_normal(32) * 0.02 for _ in range(600)] + [rows[1]] * 30
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    table = spark.createDataFrame([(i, [float(v) for v in x], 1, 2) for i, x in enumerate(rows)] + [(5000 + i, x, 1, 2) for i, x in enumerate(odd)], COLUMNS)
    return table, np.array(rows)


def test_nearest_vectors_reach_their_recall(vectors):
    table, rows = vectors
    out = vector_search.nearest_vectors(table, table.filter("vec_id % 100 = 0")).toPandas()
    found = 0
    for query, got in out.groupby("query_id"):
        away = np.sqrt(((rows - rows[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(rows)), away)) if i != query][:10]
        found += len(set(best) & set(got.vec_id))
        assert list(got.sort_values("rank").score) == pytest.approx(sorted(away[got.vec_id]))
    assert out.query_id.nunique() == 16 and found >= 0.9 * len(out) and len(out) == 160


def test_repeated_rows_take_no_other_neighbours_place(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 40)] + [(2, [2.0, 1.0])] * 30
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = vector_search.nearest_vectors(table, table.filter("vec_id in (1, 2)"), recall=1.0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in out] == [*range(2, 12), 1, *range(3, 12)]


def test_links_match_brute_force(vectors):
    table, rows = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    reach = np.arange(len(rows))
    while (lower := np.minimum(reach, np.where(linked, reach, len(rows)).min(1))).tolist() != reach.tolist():
        reach = lower
    out = vector_links.linked_vectors(table).toPandas().set_index("vec_id").sort_index()
    assert out.n_links[: len(rows)].tolist() == linked.sum(1).tolist()
    assert out.component_id[: len(rows)].tolist() == reach.tolist()
    assert (out.n_links[len(rows) :] == 0).all() and out.kept[len(rows) :].all()


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert vector_links.linked_vectors(none).count() == 0
    assert vector_search.nearest_vectors(none, none).count() == 0


@pytest.mark.parametrize("split_bytes", [97, 5000, 1 << 30])
def test_archives_come_back_whole_from_any_split(spark, tmp_path, split_bytes):
    # The last pages hold what looks like the start of a gzip member.
    texts = ["", None, "same", "same", "é" * 3000, "<p>" * 500, "\x1f\x08WARC/1.1\r\n\r\n"] + [f"page {i}" * i for i in range(30)]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", t, 1) for i, t in enumerate(texts)], "page_id long, url string, html string, bytes int")
    files = warc.write_archives(pages, str(tmp_path / "archives"))
    assert files.count() == warc.archive_files(spark, str(tmp_path / "archives")).filter("bytes > 0").count()
    got = {r.record_id: r for r in warc.read_archives(files, split_bytes).collect()}
    assert len(got) == len(texts)
    last = {t or "": i for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        record, payload = got[f"<urn:page:{i}>"], (text or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[text or ""] == i:
            assert record.record_type == "response" and record.payload == payload and record.intact
        else:
            assert record.record_type == "revisit" and record.refers_to == f"<urn:page:{last[text or '']}>"


def test_damaged_archives_lose_no_whole_record(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a/", f"page {i} " * 50) for i in range(4)], "page_id long, url string, html string")
    (file,) = warc.write_archives(pages.coalesce(1), str(tmp_path / "archives")).collect()
    records = warc.read_archives(spark.createDataFrame([file])).orderBy("position").collect()
    data = (tmp_path / "archives" / file.path.rpartition("/")[2]).read_bytes()
    parts = [data[a:b] for a, b in zip([r.position for r in records], [*(r.position for r in records[1:]), len(data)], strict=True)]
    # Deliberately damaged for the test: bytes between records, one broken record, zeros at the end.
    broken = parts[2][:60] + bytes([parts[2][60] ^ 255]) + parts[2][61:]
    damaged = parts[0] + b"junk \x1f\x8b\x08 junk" + parts[1] + broken + parts[3] + bytes(100)
    (tmp_path / "damaged.warc.gz").write_bytes(damaged)
    files = spark.createDataFrame([(str(tmp_path / "damaged.warc.gz"), len(damaged))], "path string, bytes long")
    for split_bytes in (50, 1 << 20):
        got = sorted(r.record_id for r in warc.read_archives(files, split_bytes).collect())
        assert got == sorted(records[k].record_id for k in (0, 1, 3))


def test_archives_of_an_empty_table_and_pages_without_id(spark, tmp_path):
    schema = "page_id long, url string, html string"
    assert warc.write_archives(spark.createDataFrame([], schema), str(tmp_path / "none")).count() == 0
    files = warc.write_archives(spark.createDataFrame([(None, None, "x"), (None, None, None)], schema), str(tmp_path / "some"))
    assert [r.record_id for r in warc.read_archives(files).collect()] == ["<urn:page:>"] * 2
