"""Operators on document texts against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fraudscope.llm import documents_dedup, gated_network, mixing, packing, paragraphs, pseudonyms, repeated_strings, toxicity

ODD = [(None, None), (None, "lone"), (900, ""), (901, None), (902, " \t"), (903, "one"), (903, "one")]


def test_pseudonyms_keep_format_and_links_and_can_be_undone(make_docs):
    # Invented values of each kind; the second card number has a wrong check digit.
    texts = [
        "pay 4539578763621486 or 4539-5787-6362-1486, not 4539578763621487",
        "jo.smith7@mail.example.com called +1 (988) 555-0546 from 10.1.2.3 on 1987-02-28",
        "x" * 50_000 + "1" * 50_000,
    ]
    docs = make_docs([*enumerate(texts), *ODD])
    out = pseudonyms.pseudonymise(docs, "key")
    got = {r.doc_id: r for r in out.collect() if r.doc_id is not None and r.doc_id < 10}
    first = re.findall(r"[0-9-]{16,}", got[0].text)
    assert got[0].n_replaced == 2 and first[0] == first[1].replace("-", "") != "4539578763621486"
    assert first[2] == "4539578763621487"
    assert got[1].n_replaced == 4 and not any(x in got[1].text for x in ("smith", "0546", "10.1.2.3", "1987-02-28"))
    back = pseudonyms.pseudonymise(out, "key", undo=True)
    assert sorted(map(str, (r.text for r in back.collect()))) == sorted(map(str, (r.text for r in docs.collect())))


def test_card_numbers_are_found_beside_other_numbers(make_docs):
    # Invented card numbers, next to security codes, expiry dates and other numbers.
    card, spaced, short = "4539578763621486", "4539 5787 6362 1486", "3782 822463 10005"
    beside = [f"{card} 123", f"{spaced} 12/27", f"7 {card}", f"1234 {spaced}", f"12 {card} 123", f"{card}-123", f"{card} 2027-12-01"]
    texts = [*beside, f"{short} {short}", *(f"{k} {spaced} {k + 7}" for k in range(1000, 1100)), "4539578763621487 123", "1 " * 300]
    docs = make_docs([*enumerate(texts)])
    out = pseudonyms.pseudonymise(docs, "key")
    got = {r.doc_id: r for r in out.collect()}
    new = got[0].text.split()[0]
    assert new != card and [got[i].text.replace(" ", "") for i in (0, 1, 2, 4, 5)] == [
        texts[i].replace(" ", "").replace(card, new) for i in (0, 1, 2, 4, 5)
    ]
    assert [got[i].n_replaced for i in range(8)] == [1, 1, 1, 1, 1, 1, 2, 2]
    assert got[6].text.startswith(new) and "2027-12-01" not in got[6].text
    assert not any("5787 6362" in r.text or "822463" in r.text for r in got.values())
    assert all(got[i].text == texts[i] for i in (len(texts) - 2, len(texts) - 1))
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymise(out, "key", undo=True).collect()} == dict(enumerate(texts))


def test_pseudonyms_depend_on_the_value_alone(make_docs):
    # Invented values of each kind. None of the numbers around them is a personal value.
    values = [
        "4539578763621486", "4539 5787 6362 1486", "3782 822463 10005", "3056-930902-5904", "1987-02-28", "1/2/1987", "12.3.2004",
        "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "123-45-6789", "2001:db8::8a2e:370:7334", "030 12345678",
        "+49 171 5550123", "a.b@example.org", "192.168.7.1",
    ]
    around = ["{}", "Visa-{}", "No.{}", "no {} 17", "({})", "{}, {}"]
    known = pseudonyms.pseudonymise(make_docs([*enumerate(values)]), "key")
    new = {values[r.doc_id]: r.text for r in known.collect()}
    assert all(v != new[v] and len(v) == len(new[v]) for v in values[:-1]) and new["192.168.7.1"] != "192.168.7.1"
    assert new[values[1]].replace(" ", "") == new[values[0]]
    skip = {(v, a) for v in values[4:] for a in around[1:3]} | {(v, "no {} 17") for v in ("030 12345678", "+49 171 5550123")}
    cases = [(v, a) for v in values for a in around if (v, a) not in skip]
    cases += [("1987-02-28", "{}T10:00:00Z")]
    # Every four-digit number beside a card number, and a card number behind many others.
    cases += [("4539 5787 6362 1486", f"{k:04} {{}}") for k in range(0, 10_000, 7)]
    cases += [("4539 5787 6362 1486", f"{{}} {k:04}") for k in range(0, 10_000, 7)]
    cases += [("4539 5787 6362 1486", "12 " * n + "{}") for n in (96, 97, 98, 99, 100, 30_000)]
    texts = [a.replace("{}", v) for v, a in cases]
    out = pseudonyms.pseudonymise(make_docs([*enumerate(texts)]), "key").cache()
    got = {r.doc_id: r.text for r in out.collect()}
    wrong = [(texts[i], got[i]) for i, (v, a) in enumerate(cases) if got[i] != a.replace("{}", new[v])]
    assert not wrong, wrong[:5]
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymise(out, "key", undo=True).collect()} == dict(enumerate(texts))


def test_values_that_fail_their_check_stay(make_docs):
    # Invented numbers in the format of personal values, each with a wrong check digit or part.
    texts = ["DE88 3704 0044 0532 0130 00", "666-45-6789", "4539 5787 6362 1487 12", "31/31/1987", "300.1.2.3", "std::fade::add", "2021:10:30"]
    out = pseudonyms.pseudonymise(make_docs([*enumerate(texts)]), "key").collect()
    assert {r.doc_id: r.text for r in out} == dict(enumerate(texts)) and not any(r.n_replaced for r in out)


def test_mix_meets_targets(make_docs, words):
    rows = [(i, words(1 + i % 50), ["a", "b", "c", None][i % 7 % 4]) for i in range(600)] + ODD + [(990, words(20_000), "a")]
    out = mixing.mix_sources(make_docs(rows)).toPandas()
    assert len(out) == len(rows) and (out.taken <= 2 * out["size"]).all()
    by_source = out.groupby(out.source.fillna("~")).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 2).all() and (by_source["size"] == by_source.source_size).all()
    assert by_source.target.sum() == pytest.approx(1.5 * out["size"].sum())
    assert mixing.mix_sources(make_docs([])).count() == 0


@pytest.mark.parametrize("sizes", [{"a": 9, "b": 4000, "c": 300, None: 50}, {"a": 5000, "b": 5, "c": 0}, {None: 70}, {"é": 400, "z": 400, "Z": 400}])
def test_each_source_gets_its_target(make_docs, words, sizes):
    rows = [(i, words(min(25, n - k)), s) for s, n in sizes.items() for i, k in enumerate(range(0, max(n, 1), 25))]
    out = {r.source: r.target for r in mixing.mix_sources(make_docs(rows)).select("source", "target").distinct().collect()}
    # The rule step by step: share by weight, fill sources above their limit, share the rest again.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, left, budget = {}, set(order), 1.5 * sum(sizes.values())
    while left:
        share = {s: budget * weight[s] / sum(weight[x] for x in left) for s in left}
        full = {s for s in left if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} or share
        budget -= sum(2 * sizes[s] for s in full)
        left = left - full if full else set()
    assert out == {s: pytest.approx(t) for s, t in target.items()}


def test_packing_is_gapless_and_complete(make_docs, words):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, words(i * 3)) for i in range(150)] + [(200, "It's ΣΑΣ ½ Ünïcode_ İ"), (201, words(9000)), *ODD]
    out = packing.pack_documents(make_docs(rows), path, 512).toPandas().sort_values(["sequence_id", "offset"])
    assert (out.groupby("sequence_id").length.cumsum() - out.length == out.offset).all()
    assert out.groupby("sequence_id").length.sum().max() <= 512
    assert out.length.sum() / (out.sequence_id.nunique() * 512) > 0.95
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 512):
            expected[doc_id, start, zlib.crc32(np.array(ids[start : start + 512], "<u4").tobytes())] += 1
    ids = [None if np.isnan(x) else int(x) for x in out.doc_id.astype(float)]
    assert Counter(zip(ids, out.start, out.ids_crc32, strict=True)) == expected


def shingles(text):
    found = re.findall(r"\w+", (text or "").lower())
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_brute_force(make_docs, words):
    rows = []
    for i in range(0, 400, 4):
        base = words(120).split()
        for k in range(4):
            changed = list(base)
            changed[10 * k : 10 * k + k] = words(k).split() if k else []
            rows.append((i + k, " ".join(changed)))
    rows += [(1000 + i, rows[0][1].upper()) for i in range(300)] + [x for x in ODD if x[0] != 903]
    out = {r.doc_id: r.group_id for r in documents_dedup.near_duplicates(make_docs(rows)).collect()}
    sets = {i: shingles(t) for i, t in rows if i is not None}
    reach = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                reach[a] = min(reach[a], reach[b])
    assert {i: g for i, g in out.items() if i is not None} == reach
    kept = documents_dedup.without_near_duplicates(make_docs(rows)).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(i for i, g in reach.items() if i == g)


def test_copies_with_repeated_paragraphs_are_near_duplicates(make_docs, words):
    rows = []
    for i in range(0, 40, 2):
        text = [words(100) for _ in range(5)]
        rows += [(i, "\n".join(text)), (i + 1, "\n".join(text + text[:1] * 10))]
    out = {r.doc_id: r.group_id for r in documents_dedup.near_duplicates(make_docs(rows)).collect()}
    assert out == {i: i - i % 2 for i in range(40)}


def test_passages_inside_other_paragraphs_are_found(make_docs, words):
    shared = [words(50) for _ in range(40)]
    rows = [(2 * i + k, f"{words(60 + i)}\n{words(7 * k + i)} {x} {words(30)}") for i, x in enumerate(shared) for k in (0, 1)]
    rows += [(200, f"{words(90)} {words(30)}"), (201, shared[0].replace(" ", "\n")), *ODD]
    out = {(r.doc_id, r.paragraph): r.kept_doc_id for r in paragraphs.shared_passages(make_docs(rows)).collect()}
    assert {doc for doc, _ in out} == {*range(1, 80, 2), 201}
    assert all(first == (0 if doc == 201 else doc - 1) for (doc, _), first in out.items())
    assert all(n == 1 for doc, n in out if doc != 201)
    assert paragraphs.shared_passages(make_docs([])).count() == 0


def test_every_place_a_paragraph_shares_passages_with_is_named(make_docs, words):
    one, two, three = words(60), words(60), words(60)
    rows = [(1, f"{words(30)} {one} {words(30)}"), (2, f"{words(30)} {two} {words(30)}"), (3, f"{one} {two} {three}")]
    rows += [(4, f"{one} {two} {three}"), (5, f"{words(30)} {three}")]
    out = {(r.doc_id, r.kept_doc_id): r.whole for r in paragraphs.all_repeats(make_docs(rows)).collect()}
    assert out == {(3, 1): False, (3, 2): False, (4, 1): False, (4, 2): False, (4, 3): True, (5, 3): False}


def test_repeated_paragraphs_keep_the_first(make_docs, words):
    passage = words(60)
    near = " ".join([*passage.split()[:58], "other", "end"])
    docs = make_docs([(1, f"{words(40)}\n{passage}"), (2, f"{passage}\n{words(30)}"), (3, near), (4, words(50)), *ODD])
    removed = paragraphs.repeated_paragraphs(docs)
    assert sorted(map(tuple, removed.collect())) == [(2, 0, 1, 1), (3, 0, 1, 1)]
    left = {r.doc_id: r.text for r in paragraphs.without_paragraphs(docs.filter("doc_id < 10"), removed).collect()}
    assert passage in left[1] and passage not in left[2] and left[3] == ""


def test_repeated_paragraphs_match_brute_force(make_docs, words):
    lines = []
    for _ in range(60):
        base = words(80).split()
        for k in range(4):
            changed = list(base)
            changed[15 * k : 15 * k + 2 * k] = words(2 * k).split() if k else []
            lines.append(" ".join(changed))
    lines = lines[::3] + lines[1::3] + lines[2::3]
    rows = [(i // 5, "\n".join([*lines[i : i + 5], words(8), ""])) for i in range(0, len(lines), 5)]
    removed = paragraphs.repeated_paragraphs(make_docs(rows)).collect()
    sets = {(d, n): shingles(x) for d, text in rows for n, x in enumerate(text.split("\n")) if len(x.split()) >= 20}
    first = {p: p for p in sets}
    links = [(a, b) for a in sets for b in sets if b < a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for _ in range(4):
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    assert len(links) > 50
    assert {(r[0], r[1]): (r[2], r[3]) for r in removed} == {p: f for p, f in first.items() if p != f}


def test_repeated_strings_match_brute_force(make_docs, words):
    length, blocks = 40, [words(30) for _ in range(4)]
    rows = [(i, blocks[i % 4][i % 90 : i % 90 + 70] + words(i % 5) + "ab" * (i % 30) + "é") for i in range(120)]
    rows += [(500, "z" * 41), (501, "y" * 40), *ODD]
    seen = Counter(t[s : s + length] for t in ((t or "").encode() for _, t in rows) for s in range(len(t) - length + 1))
    expected = []
    for doc_id, text in rows:
        text = (text or "").encode()
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - length + 1):
            if seen[text[s : s + length]] > 1:
                gone[s : s + length] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    got = repeated_strings.without_repeated_strings(make_docs(rows), length).drop("kept")
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_frequent_strings_are_sorted_by_several_tasks(make_docs, words):
    length, line = 40, words(12)[:36]
    rows = [(i, f"{words(4)} {'abc'[i % 3]}{line}{'xyz'[i % 2]}{i % 5} {words(4)}") for i in range(300)]
    texts = make_docs(rows).selectExpr("doc_id", "xxhash64(text) text_hash", "text")

    def covered(**settings):
        ranges = repeated_strings.repeated_ranges(texts, length, **settings).collect()
        return {(r.doc_id, k) for r in ranges for k in range(r.first, r.last)}

    assert covered(part_bytes=500) == covered(part_bytes=0) == covered() != set()


def test_very_long_texts_and_strings_with_equal_power_sums(make_docs, words):
    # Strings of this kind have equal sums of powers modulo 2^64, whatever the odd base.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    line = words(100)[:450]
    rows = [(1, one[:1024]), (2, other[:1024]), (3, f"{words(500_000)}{line}{words(100)}"), (4, line), (5, "xyz" * 200_000)]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_strings.without_repeated_strings(make_docs(rows)).collect()}
    seen = Counter(t[s : s + 400] for t in (one[:1024], other[:1024]) for s in range(625))
    gone = np.zeros((2, 1024), bool)
    for k, t in enumerate((one[:1024], other[:1024])):
        for s in range(625):
            if seen[t[s : s + 400]] > 1:
                gone[k, s : s + 400] = True
    assert [got[1][0], got[2][0]] == gone.sum(1).tolist()
    assert got[3] == got[4] == (450, 1) and got[5] == (600_000, 1)


def test_network_gradient_is_right():
    rng = np.random.default_rng(0)
    p = {k: v.astype(float) for k, v in gated_network.new_parameters(50, 4, 3).items()}
    words, real, labels = rng.integers(0, 50, (6, 5, 2)), np.arange(6)[:, None] < [6, 3, 6, 1, 4], np.array([1, 0, 1, 0, 1])
    gradient = gated_network.gradients(words, real, labels, p)[1]
    for name, values in p.items():
        flat = values.reshape(-1)
        for i in rng.integers(0, flat.size, 4):
            at, losses = flat[i], []
            for step in (1e-3, -1e-3):
                flat[i] = at + step
                losses.append(gated_network.gradients(words, real, labels, p)[0])
            flat[i] = at
            assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(gradient[name].reshape(-1)[i], abs=1e-6)


def test_toxicity_of_held_out_documents(spark, make_docs, words):
    # "grobian" and "lout" stand for insults.
    insult = lambda i, k: ("lout", "grobian")[k % 2] if i % 3 == 0 else ""
    rows = [(i, " ".join(f"{words(15)} {insult(i, k)}" for k in range(2 + i % 6))) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    out = toxicity.toxicity(make_docs(rows + ODD), labels).toPandas()
    assert len(out) == len(rows + ODD) and out.score.between(0, 1).all()
    tested = out[out.held_out & (out.doc_id < 900)]
    assert ((tested.doc_id % 3 == 0) == (tested.predicted == 1)).mean() > 0.9
    assert toxicity.toxicity(make_docs(rows[:3]), labels.limit(0)).count() == 3


def test_empty_tables(make_docs):
    none = make_docs([])
    assert documents_dedup.near_duplicates(none).count() == 0
    assert paragraphs.repeated_paragraphs(none).count() == 0
    assert repeated_strings.without_repeated_strings(none).count() == 0
    assert pseudonyms.pseudonymise(none, "k").count() == 0


def test_pipeline_judges_rows_by_their_own_text(spark, make_docs, words, tmp_path):
    import corpus_pipeline

    # "grobian" stands for an insult. Few different words, so that a small sample tells them apart from it.
    known, rng = words(300).split(), random.Random(7)
    plain = lambda n: " ".join(rng.choice(known) for _ in range(n))
    insulting = lambda: " ".join(f"{plain(3)} grobian" for _ in range(15))
    rows = [(i, insulting() if i % 3 == 0 else plain(60)) for i in range(600)]
    copy, lone = plain(80), plain(80)
    odd = [(None, insulting()), (None, f"{lone} card 4539578763621486"), (1000, insulting()), (1000, plain(70)), (1001, copy), (1002, copy), (1002, plain(75))]
    make_docs([*rows, *odd, (None, None), (1003, "")]).drop("size", "id", "part").write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    stages, docs = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stages[name] = docs.collect()
    left = Counter(r.doc_id for r in stages["toxicity"])
    assert not any("grobian" in (r.text or "") for r in stages["toxicity"])
    assert left[None] == 2 and left[1000] == 1 and left[1002] == 2
    left = Counter(r.doc_id for r in stages["near_duplicates"])
    assert left[1001] + left[1002] == 2 and left[None] == 2 and left[1000] == left[1003] == 1
    assert sum((r.text or "") == copy for r in stages["near_duplicates"]) == 1
    assert not any("4539578763621486" in (r.text or "") for r in stages["pseudonyms"])
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("length > 0").count() > 400
