"""Repeated passages: paragraphs that occur, equal or slightly changed, in other places.

Plain MinHash signatures are cut into bands, colliding paragraphs are compared by the exact
Jaccard similarity of their word shingles, and every component of similar paragraphs keeps its
first one. A passage that repeats inside longer, otherwise different paragraphs is found by the
smallest of the hashes in every window of its runs of words, which equal passages share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.corpus import read_table
from fraudscope.llm.hashing import mixed, shingle_hashes, text_blocks, word_hashes
from fraudscope.llm.near_text import SIMILARITY, Signature, bands_for, similar_groups
from fraudscope.llm.tiles import limited
from fraudscope.session import cut_lineage

BAND_ROWS = 3
RECALL = 0.995

# Shorter paragraphs are headings, signatures and licence lines, which repeat for good reason.
MIN_WORDS = 20

# Every passage of PASSAGE_WORDS that repeats is found; none is reported for less than RUN_WORDS.
PASSAGE_WORDS = 50
RUN_WORDS = 26
WINDOWS_AT_ONCE = 1 << 16


def minhash_signature(size: int) -> Signature:
    """MinHash of ``size`` values over the distinct shingles of each text."""
    keys = mixed(np.arange(1, 2 * size + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out = np.empty((len(offsets) - 1, size), np.uint64)
        for k in range(size):
            turned = (hashes ^ keys[2 * k]) * keys[2 * k + 1]
            out[:, k] = np.minimum.reduceat(turned ^ (turned >> np.uint64(32)), offsets[:-1])
        return out

    return sign


def paragraphs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``id`` (doc_id and paragraph number from 0) and ``text`` of all lines with enough words."""
    lines = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    long_enough = F.size(F.split(F.trim("text"), r"\s+", min_words)) >= min_words
    return lines.filter(long_enough).select(F.struct("doc_id", "paragraph").alias("id"), "text")


def repeated_paragraphs(
    docs: DataFrame, similarity: float = SIMILARITY, min_words: int = MIN_WORDS, recall: float = RECALL
) -> DataFrame:
    """Paragraphs to remove: ``doc_id, paragraph``, and ``kept_doc_id, kept_paragraph`` that stays for it.

    Paragraphs are lines of at least ``min_words`` words, numbered from 0 among all lines of the
    text. They are similar if their sets of five-word shingles have at least the given Jaccard
    similarity. Of each component the one with the smallest doc_id and number stays. Null and
    empty texts have no paragraphs; rows without a doc_id take no part. Rows that repeat a
    doc_id are one document. Other columns are left out; an empty table gives an empty result.
    """
    bands = bands_for(similarity, BAND_ROWS, recall)
    groups = similar_groups(paragraphs(docs, min_words), minhash_signature(bands * BAND_ROWS), BAND_ROWS, similarity)
    return groups.filter("id <> group").select(
        "id.doc_id",
        "id.paragraph",
        F.col("group.doc_id").alias("kept_doc_id"),
        F.col("group.paragraph").alias("kept_paragraph"),
    )


def without_paragraphs(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, less the paragraphs listed in ``removed``."""
    by_document = removed.groupBy("doc_id").agg(F.collect_set("paragraph").alias("gone"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    return docs.select("doc_id", "text").join(by_document, "doc_id", "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")
    )


def passage_runs(docs: DataFrame, passage_words: int = PASSAGE_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """``run`` (a hash of ``run_words`` words), ``doc_id`` and the ``paragraph`` it starts in.

    Of the runs in every passage of ``passage_words`` words the one with the smallest hash is
    taken, so equal passages have at least one run in common, wherever they stand.
    """
    width = passage_words - run_words + 1

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                words, starts, _, per_text = word_hashes(data, offsets)
                hashes, firsts = shingle_hashes(words, per_text, run_words)
                if len(hashes) < width:
                    continue
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                views = np.lib.stride_tricks.sliding_window_view(hashes, width)
                least = [views[i : i + WINDOWS_AT_ONCE].argmin(1) for i in range(0, len(views), WINDOWS_AT_ONCE)]
                chosen = np.arange(len(views)) + np.concatenate(least)
                chosen = np.unique(chosen[owner[: len(views)] == owner[width - 1 :]])
                text = owner[chosen]
                at = starts[per_text[text] + chosen - firsts[text]]
                breaks = np.flatnonzero(data == 10)
                paragraph = np.searchsorted(breaks, at) - np.searchsorted(breaks, offsets[text])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[chosen].view(np.int64)), batch["doc_id"].take(pa.array(first + text)), pa.array(paragraph.astype(np.int32))],
                    ["run", "doc_id", "paragraph"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(choose, f"run long, doc_id {kind}, paragraph int")


def shared_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, run_words: int = RUN_WORDS) -> DataFrame:
    """Paragraphs in which a passage starts that an earlier document has too, with each passage's first place.

    Columns as in :func:`repeated_paragraphs`; a paragraph has a row for every place it shares
    passages with. All documents that share a passage of
    ``passage_words`` words are found, shorter ones of at least ``run_words`` by chance. Passages
    may go on over several lines. Texts with fewer words and rows without a doc_id take no part.
    """
    runs = passage_runs(docs, passage_words, run_words)
    place = F.struct("doc_id", "paragraph")
    found = runs.groupBy("run").agg(F.min(place).alias("first"), F.max("doc_id").alias("last"))
    found = cut_lineage(found.filter("first.doc_id <> last").select("run", "first"))
    return (
        limited(runs, found, "run")
        .filter("doc_id <> first.doc_id")
        .select("doc_id", "paragraph", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.paragraph").alias("kept_paragraph"))
        .distinct()
    )


def all_repeats(docs: DataFrame) -> DataFrame:
    """Every pair of a paragraph and an earlier one that it repeats as a whole or shares a passage with.

    Columns as in :func:`repeated_paragraphs`, and ``whole``, which tells the two apart.
    """
    whole = repeated_paragraphs(docs).withColumn("whole", F.lit(True))
    pairs = whole.unionByName(shared_passages(docs).withColumn("whole", F.lit(False)))
    return pairs.groupBy("doc_id", "paragraph", "kept_doc_id", "kept_paragraph").agg(F.max("whole").alias("whole"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs of all documents that repeat an earlier one, as a whole or in a passage.

    ``whole`` tells which; only whole paragraphs can be removed without losing other text.
    """
    return all_repeats(read_table(spark, tables_dir, "documents"))
