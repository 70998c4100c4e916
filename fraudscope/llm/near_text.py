"""Links between similar texts: banded signatures give candidates, exact comparison decides.

Shared by the operators on whole documents and on paragraphs, which differ in the texts they
compare and in how they draw signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.components import components
from fraudscope.llm.hashing import distinct_counts, mixed, shingle_hashes, text_blocks, word_hashes
from fraudscope.llm.tiles import first_reached, limited, tiled, to_compare
from fraudscope.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCK_ROWS = 1024

# (hashes, counts, offsets) of the texts' shingles -> one row of signature values per text, or several
# rows whose bands are compared with each other too.
Signature = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Fewest bands of ``rows`` values in which a pair of that similarity collides once with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def signed_texts(texts: DataFrame, signature: Signature, rows: int) -> DataFrame:
    """``id``, ``same`` and ``bands`` of all ``texts`` (``id, text``) that have words.

    ``same`` is a hash of 128 bits of all words; ``bands`` has a hash for every ``rows`` values,
    equal ones once.
    """

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                words, _, _, per_text = word_hashes(data, offsets)
                hashes, counts, at = distinct_counts(*shingle_hashes(words, per_text, SHINGLE_WORDS))
                full = np.flatnonzero(np.diff(at))
                if not len(full):
                    continue
                values = signature(hashes, counts, np.append(at[full], at[-1]))
                keys = values.reshape(len(full), -1, rows)
                bands = np.zeros(keys.shape[:2], np.uint64) + np.arange(keys.shape[1], dtype=np.uint64) % np.uint64(values.shape[-1] // rows)
                for k in range(rows):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + keys[:, :, k])
                whole = [shingle_hashes(words, per_text, 1 << 40)[0], shingle_hashes(words ^ np.uint64(0xA5A5A5A5), per_text, 1 << 40)[0]]
                ends = np.arange(len(full) + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(first + full)),
                        pa.array([x.tobytes() for x in np.stack(whole, axis=1)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.view(np.int64).ravel())),
                    ],
                    ["id", "same", "bands"],
                )

    return texts.select("id", "text").mapInArrow(
        sign, f"id {texts.schema['id'].dataType.simpleString()}, same binary, bands array<long>"
    ).withColumn("bands", F.array_distinct("bands"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``id`` and ``shingles``: the distinct shingles of each text as sorted 32-bit hashes."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                words, _, _, per_text = word_hashes(data, offsets)
                hashes, firsts = shingle_hashes(words, per_text, SHINGLE_WORDS)
                hashes, _, at = distinct_counts(hashes >> np.uint64(32), firsts)
                small = hashes.astype("<u4").tobytes()
                sets = [small[4 * a : 4 * b] for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(sets)), pa.array(sets, pa.binary())], ["id", "shingles"])

    return texts.select("id", "text").mapInArrow(
        pack, f"id {texts.schema['id'].dataType.simpleString()}, shingles binary"
    )


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose shingle sets have at least that Jaccard similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for x, y in zip(batch["of_a"], batch["of_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4")
                shared = len(x) + len(y) - len(np.union1d(x, y)) if min(len(x), len(y)) >= similarity * max(len(x), len(y)) else 0
                close.append(shared >= similarity * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    kind = sets.schema["id"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, f"a {kind}, b {kind}")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times > 1
    column = (np.cumsum(often) - 1)[value]
    owner, column = owner[often[value]], column[often[value]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(often.sum()), 1024):
        a, b = np.searchsorted(column, [first, first + 1024])
        has = np.zeros((len(sets), 1024), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    return shared


def linked_within(members: DataFrame, similarity: float) -> DataFrame:
    """Links (``a, b``) that connect all similar ``members`` of a bucket from different groups.

    ``members`` are ``bucket, id, group`` (a number) and ``shingles``. All pairs are compared in tiles; what comes
    out is one link per text at most, to the first text of its tile that it can reach.
    """

    def compare(tile: pa.Table) -> pa.Table:
        group = tile["group"].to_numpy()
        if (group == group[0]).all():
            return tile.select(["id", "id"]).slice(0, 0).rename_columns(["a", "b"])
        sets = [np.frombuffer(x.as_buffer(), "<u4") for x in tile["shingles"]]
        sizes = np.array([len(x) for x in sets])
        shared = shared_counts(sets)
        linked = to_compare(tile) & (group[:, None] != group)
        linked &= shared >= similarity * (sizes[:, None] + sizes - shared)
        linked |= linked.T
        touched = np.flatnonzero(linked.any(1))
        ids = tile["id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(touched)), "b": ids.take(pa.array(first_reached(linked)[touched]))})

    kind = members.schema["id"].dataType.simpleString()
    return tiled(members, "bucket", "id", BLOCK_ROWS).groupBy("bucket", "x", "y").applyInArrow(compare, f"a {kind}, b {kind}")


def similar_groups(texts: DataFrame, signature: Signature, rows: int, similarity: float = SIMILARITY) -> DataFrame:
    """``id`` and ``group`` of all texts that have a similar one; ``group`` is the smallest id in reach.

    Texts of equal words form one group at once, and only its smallest id goes on. Each bucket
    of colliding texts compares all of them with its smallest id. Where that leaves more than
    one group in a bucket, its pairs from different groups are compared in tiles. So a bucket of
    close copies costs its length, and no link between colliding texts is missed.
    """
    signed = cut_lineage(signed_texts(texts, signature, rows))
    firsts = signed.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.first("bands").alias("bands"))
    firsts = cut_lineage(firsts)
    repeated = cut_lineage(firsts.filter("n > 1").select("same", "first"))
    equal = limited(signed.select("id", "same"), repeated, "same").select(F.col("id").alias("a"), F.col("first").alias("b"))
    buckets = firsts.select(F.explode("bands").alias("bucket"), F.col("first").alias("id"))
    shared = cut_lineage(buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n")).filter("n > 1"))
    members = cut_lineage(limited(buckets, shared, "bucket"))
    involved = cut_lineage(members.select("id").distinct())
    sets = cut_lineage(shingle_sets(limited(texts, involved, "id", "left_semi")).dropDuplicates(["id"]))
    stars = members.filter("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    links = cut_lineage(verified(stars, sets, similarity))
    joined = cut_lineage(components(links))
    placed = members.filter("n > 2").join(joined, "id", "left").select(
        "bucket", "id", "least", F.coalesce("component", "id").alias("group")
    )
    open_buckets = cut_lineage(
        placed.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g <> h").select("bucket")
    )
    left = limited(placed, open_buckets, "bucket", "left_semi").select("bucket", "id", F.xxhash64("group").alias("group"))
    more = linked_within(left.join(sets, "id"), similarity)
    return components(links.union(more).union(equal)).withColumnRenamed("component", "group")
