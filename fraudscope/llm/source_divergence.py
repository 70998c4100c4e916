"""How far the vocabulary of each source lies from its language and from its other sources.

Terms are counted once, inside the tasks that read the texts. What a term contributes depends
only on how often the source and the language use it, so terms with the same two counts form a
cell: a value is worked out per cell, cells are ranked by value with the number of terms before
them, and only cells that reach the ranks asked for are expanded into terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.corpus import read_table
from fraudscope.llm.tiles import limited
from fraudscope.session import cut_lineage

# Runs of ASCII letters and of everything beyond ASCII, in UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
BETWEEN = re.compile(rb"[^a-z\x80-\xff]|\Z")

# Bytes of a text split into terms at a time, and distinct terms that a task holds before it hands them on.
SLICE_BYTES = 1 << 20
HELD_TERMS = 300_000

# Sources and terms that are compared in one task at most, about.
TILE_SOURCES, TILE_TERMS = 64, 8192

# The same result in SQL, for tables that one machine can hold.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS k, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
uses AS (
  SELECT k, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
in_lang AS (
  SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT k) >= 30),
groups AS (SELECT DISTINCT lang, source FROM texts),
in_group AS (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL),
counted AS (
  SELECT g.lang, g.source, l.term, coalesce(i.n, 0) AS n, l.n AS lang_n
  FROM groups g JOIN in_lang l USING (lang) LEFT JOIN in_group i USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n,
    1 + 1000000000::HUGEINT * (n + 5) // (sum(n) OVER w + 5 * count(*) OVER w) AS p,
    1 + 1000000000::HUGEINT * (lang_n + 5) // (sum(lang_n) OVER w + 5 * count(*) OVER w) AS q
  FROM counted WINDOW w AS (PARTITION BY lang, source)),
apart AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN apart ON apart.lang = a.lang AND apart.source = a.source AND apart.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def text_terms(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    text, start, found = text.lower(), 0, Counter()
    while start < len(text):
        end = BETWEEN.search(text, min(start + SLICE_BYTES, len(text))).start()
        found.update(TERM.findall(text, start, end))
        start = end + 1
    return found


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, docs, n``: partial counts of the texts of ``lang, source, text``."""
    docs, uses = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            names = list(terms)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(names), pa.string()),
                "source": pa.array([source] * len(names), pa.string()),
                "term": pa.array(names, pa.binary()).cast(pa.string()),
                "docs": pa.array([docs[lang, source][x] for x in names], pa.int64()),
                "n": pa.array(terms.values(), pa.int64()),
            })
        docs.clear()
        uses.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            terms, group = text_terms(text.as_py().encode()), uses[lang, source]
            held -= len(group)
            group.update(terms)
            held += len(group)
            docs[lang, source].update(terms.keys())
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def share(count: str, total: str) -> str:
    """SQL of a smoothed share in billionths, rounded down, plus one; exact for any counts."""
    return f"1 + cast({count} + 5 as decimal(28, 0)) * 1000000000 div greatest({total} + 5 * kept_terms, 1)"


def summed_gaps(tile: pa.Table) -> pa.Table:
    """Sums of the differences between every two sources of a tile, over the terms that occur in it."""
    rows = tile.filter(pc.is_valid(tile["term"]))
    marks = tile.filter(pc.is_null(tile["term"]))
    names, block, rest = marks["source"].to_pylist(), marks["block"].to_numpy(), marks["p"].to_numpy()
    known = pa.array(names, pa.string())
    row = pc.index_in(rows["source"], known).to_numpy()
    column = rows["term"].combine_chunks().dictionary_encode() if rows.num_rows else None
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    terms = len(column.dictionary) if rows.num_rows else 0
    shares = np.repeat(rest[:, None], terms, axis=1)
    if terms:
        shares[row, column.indices.to_numpy()] = rows["p"].to_numpy()
    cross = tile["x"][0].as_py() != tile["y"][0].as_py()
    found = []
    for i in range(len(names)):
        gaps = np.abs(shares - shares[i]).sum(1)
        found += [
            (names[i], names[j], int(gaps[j])) for j in range(len(names))
            if names[i] < names[j] and (not cross or block[i] != block[j])
        ]
    a, b, value = zip(*found, strict=True) if found else ((), (), ())
    return pa.table({
        "lang": pa.array([tile["lang"][0].as_py()] * len(a), pa.string()), "a": pa.array(a, pa.string()),
        "b": pa.array(b, pa.string()), "gap": pa.array(value, pa.int64()), "seen": pa.array([terms] * len(a), pa.int64()),
    })


def source_pairs(groups: DataFrame, uses: DataFrame) -> DataFrame:
    """``lang, source, item, value`` of every two sources of a language: their summed difference of shares."""
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).alias("blocks"))
    placed = limited(groups, cut_lineage(blocks), "lang").select(
        "lang", "source", F.pmod(F.xxhash64("source"), "blocks").alias("block"), "blocks",
        F.ceil(F.col("kept_terms") / TILE_TERMS).alias("parts"), F.expr(share("0", "group_total")).alias("rest"),
    )
    placed = cut_lineage(placed)
    # Each part of the terms has a row for every source, also for one that uses none of them.
    marks = placed.filter("parts > 0").select(
        "lang", "source", "block", "blocks", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"),
        F.lit(None).cast("string").alias("term"), F.col("rest").alias("p"),
    )
    used = limited(uses, placed, ["lang", "source"]).select(
        "lang", "source", "block", "blocks", F.pmod(F.xxhash64("term"), "parts").alias("part"), "term", "p"
    )
    tiles = (
        marks.union(used).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("lang", "source", "block", "part", "term", "p", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )
    sums = (
        tiles.groupBy("lang", "part", "x", "y").applyInArrow(summed_gaps, "lang string, a string, b string, gap long, seen long")
        .groupBy("lang", "a", "b").agg(F.sum("gap").alias("gap"), F.sum("seen").alias("seen"))
    )
    ends = placed.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"))
    pairs = placed.join(ends, "lang").filter("source <> item").withColumns({
        "a": F.least("source", "item"), "b": F.greatest("source", "item"),
    })
    sizes = groups.select("lang", "source", "kept_terms")
    # Terms that neither source uses differ by what both give to a term without uses.
    value = F.coalesce(F.expr("gap + (kept_terms - seen) * abs(rest - item_rest)"), F.lit(0)).cast("long")
    return pairs.join(sums, ["lang", "a", "b"], "left").join(sizes, ["lang", "source"]).select(
        "lang", "source", "item", value.alias("value")
    )


def leading_terms(uses: DataFrame, ranks: int) -> DataFrame:
    """``lang, source, item, value`` of the terms that each source uses most beyond its language."""
    group = ["lang", "source"]
    cells = cut_lineage(uses.groupBy(*group, "n", "lang_n").agg(
        F.first("p").alias("p"), F.first("q").alias("q"), F.count("*").alias("terms")
    ).filter("p > q").withColumn("value", F.expr("p - q")))
    first = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    values = values.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= ranks)
    before = F.sum("terms").over(first.rowsBetween(Window.unboundedPreceding, -1))
    reached = values.withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") < ranks)
    chosen = cut_lineage(cells.join(reached.select(*group, "value"), [*group, "value"]).select(*group, "n", "lang_n", "value"))
    found = limited(uses, chosen, [*group, "n", "lang_n"]).select(*group, F.col("term").alias("item"), "value")
    order = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= ranks).drop("place")


def source_divergence(docs: DataFrame, least_docs: int = 30, ranks: int = 50) -> DataFrame:
    """What sets the sources of each language apart, in exact whole numbers.

    Terms are runs of letters, with A to Z in lower case; a language keeps those in at least
    ``least_docs`` of its documents. A source and its language each give a kept term a smoothed
    share of their uses, in billionths. Returns ``lang, source, part, item, value, rank``: part
    ``pair`` has every other source of the language, by the summed difference of shares; part
    ``term`` the first ``ranks`` terms that the source uses and prefers, by the difference from
    the language. Ties go by the item's UTF-8 bytes.

    Null texts, languages and sources count as empty ones, repeated rows as documents of their own.
    Other columns are left out; an empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(count_terms, "lang string, source string, term string, docs long, n long")
    in_source = counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    terms = cut_lineage(
        in_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .filter(F.col("docs") >= least_docs)
    )
    by_source = terms.select("lang", "term", "lang_n", F.inline("sources"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("lang_n").alias("lang_total"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("group_total"))
    groups = cut_lineage(
        texts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .na.fill(0, ["kept_terms", "lang_total", "group_total"])
    )
    uses = limited(by_source, groups.filter("kept_terms > 0"), ["lang", "source"]).withColumns({
        "p": F.expr(share("n", "group_total")), "q": F.expr(share("lang_n", "lang_total")),
    })
    found = (
        source_pairs(groups, uses).withColumn("part", F.lit("pair"))
        .unionByName(leading_terms(uses, ranks).withColumn("part", F.lit("term")))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))


def corpus_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets the sources of each language apart, over all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
