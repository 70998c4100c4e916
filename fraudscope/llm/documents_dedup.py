"""Near-duplicate documents by weighted MinHash with darts.

Every shingle owns a region as wide as the number of times it occurs in the text. Hashed darts
fall on all regions at random times; where and when depends on the shingle alone. Only darts up
to a time at which each coordinate of the signature should have one are thrown, so the work
grows with the text's length plus the signature's, not with their product. The earliest dart
of a coordinate is its value. Two texts agree in a coordinate with a probability equal to the
weighted Jaccard similarity of their shingles.

Texts that repeat some of their lines can have the same set of shingles and yet very different
weights. So a second signature gives every shingle a region of width 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.corpus import DOCUMENT_COLUMNS, read_table
from fraudscope.llm.hashing import mixed
from fraudscope.llm.near_text import SIMILARITY, Signature, bands_for, similar_groups
from fraudscope.llm.tiles import limited
from fraudscope.session import cut_lineage

BAND_ROWS = 5
RECALL = 0.995


def dart_signature(size: int) -> Signature:
    """Weighted MinHash of ``size`` coordinates."""

    def uniform(x: np.ndarray) -> np.ndarray:
        return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)

    def sign(hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts = len(offsets) - 1
        owner = np.repeat(np.repeat(np.arange(texts), np.diff(offsets)), counts)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        cell = mixed(np.repeat(hashes, counts) + turn.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        until = size * (np.log(size) + 3) / np.bincount(owner, minlength=texts)
        out = np.zeros((texts, size), np.uint64)
        todo = np.ones(texts, bool)
        while todo.any():
            mine = todo[owner]
            seed, text = cell[mine], owner[mine]
            time, darts = np.zeros(len(seed)), []
            while len(seed):
                seed = mixed(seed + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(uniform(seed))
                hit = time <= until[text]
                seed, text, time = seed[hit], text[hit], time[hit]
                darts.append((text, mixed(~seed), time))
            text, dart, time = (np.concatenate(x) for x in zip(*darts, strict=True))
            place = text * size + (dart % np.uint64(size)).astype(np.int64)
            order = np.lexsort((time, place))
            place, dart = place[order], dart[order]
            first = np.flatnonzero(np.diff(place, prepend=-1))
            out.ravel()[place[first]] = dart[first]
            # Rarely a coordinate got no dart; then the text's darts are thrown for twice as long.
            todo &= np.bincount(place[first] // size, minlength=texts) < size
            until = until * 2
        return out

    return sign


def weighted_and_plain(size: int) -> Signature:
    """Two dart signatures side by side: shingles weighted by their number, and each counted once."""
    darts = dart_signature(size)

    def sign(hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.stack([darts(hashes, counts, offsets), darts(hashes, np.ones_like(counts), offsets)], axis=1)

    return sign


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, group_id, kept`` for all documents: one of each group of near copies is kept.

    Texts are near copies if the sets of their shingles of five words (letter case and
    punctuation aside) have at least the given Jaccard similarity. ``group_id`` is the smallest
    doc_id that can be reached over such pairs, and that document is kept. Texts without words,
    and rows without a doc_id, are like nothing else and are kept. Rows of one doc_id are one
    document. Other columns are left out; an empty table gives an empty result.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    bands = bands_for(similarity, BAND_ROWS, recall)
    groups = cut_lineage(similar_groups(texts, weighted_and_plain(bands * BAND_ROWS), BAND_ROWS, similarity))
    return limited(docs.select("doc_id"), groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id",
        F.coalesce("group", "doc_id").alias("group_id"),
        F.coalesce(F.col("group") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The documents that :func:`near_duplicates` keeps, with the columns of documents.

    Rows without a doc_id, or with the doc_id of another row, are told apart by their text. A
    row that repeats another in doc_id and text is dropped as well.
    """
    repeated = cut_lineage(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id", F.lit(True).alias("shared")))
    by_text = -F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62)) - 1
    keyed = limited(docs.select(*DOCUMENT_COLUMNS), repeated, "doc_id", "left").withColumn(
        "key", F.when(F.col("shared") | F.col("doc_id").isNull(), by_text).otherwise(F.col("doc_id"))
    )
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), **settings)
    dropped = cut_lineage(groups.filter("not kept").select(F.col("doc_id").alias("key")).distinct())
    kept = limited(keyed, dropped, "key", "left_anti")
    told_by_text = F.col("shared") | F.col("doc_id").isNull()
    return (
        kept.filter(~F.coalesce(told_by_text, F.lit(False)))
        .union(kept.filter(told_by_text).dropDuplicates(["key"]))
        .select(*DOCUMENT_COLUMNS)
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, with the one that stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
