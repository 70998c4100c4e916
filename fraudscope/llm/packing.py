"""Packing tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest. All pieces are then
packed by their lengths alone: the histogram of lengths has at most one entry per length, so
the packing patterns are worked out once for all pieces of equal length. Lengths go longest
first, each to the packs that are shortest so far. The patterns are joined back to the pieces
by rank within their length.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.corpus import read_table
from fraudscope.operators.ordered import join_small
from fraudscope.session import cut_lineage

END_OF_DOCUMENT = 1

# Words kept with their ids per Python worker; then the table starts anew.
KNOWN_WORDS = 500_000

PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
PIECES_SCHEMA = ", ".join(f"{c} long" for c in PIECE_COLUMNS)

# Texts of Latin letters only are split into the tokenizer's own words here, so that ids are
# looked up per distinct word. Letters are lower case by then. All other texts go to the
# tokenizer whole.
NOT_LATIN = re.compile("[^\x00-įı-ž]")
WORDS = re.compile(
    "'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ž]+|[0-9²³¹¼½¾]|[^\t-\r \x85\xa0a-zªµºß-öø-ž0-9²³¹¼½¾]+"
)


class WordIds:
    """Token ids of texts as bytes, 4 per id, from a lower-casing tokenizer that never joins words."""

    def __init__(self, path: str, known_words: int = KNOWN_WORDS) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.known_words = known_words

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def __call__(self, text: str) -> bytes:
        if NOT_LATIN.search(text):
            return self._encode([text])[0]
        words = WORDS.findall(text.lower())
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            missing = list({w for w in words if w not in known})
        if len(known) > self.known_words:
            known.clear()
            missing = list(set(words))
        known.update(zip(missing, self._encode(missing), strict=True))
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str, known_words: int) -> WordIds:
    return WordIds(path, known_words)


def tokenised_pieces(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, known_words: int = KNOWN_WORDS
) -> DataFrame:
    """Pieces of at most ``sequence_length`` ids of each document, its end mark included."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_path, known_words)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, sequence_length):
                    piece = ids[4 * start : 4 * (start + sequence_length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, PIECE_COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES_SCHEMA)


def pack_histogram(counts: dict[int, int], sequence_length: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns ``(packs, [(length, times in a pack), ...])`` for pieces counted by length.

    Shortest pack first: the heap holds the patterns by room left, most room on top. A length
    goes to the packs on top, as often as they stay the shortest, and splits off a pattern if
    it doesn't fill all its packs.
    """
    full: list[tuple[int, list[tuple[int, int]]]] = []
    open_packs: list[tuple[int, int, int, list[tuple[int, int]]]] = []
    made = 0

    def put(room: int, packs: int, pattern: list[tuple[int, int]]) -> None:
        nonlocal made
        made += 1
        if room:
            heapq.heappush(open_packs, (-room, made, packs, pattern))
        else:
            full.append((packs, pattern))

    def extended(pattern: list[tuple[int, int]], length: int, times: int) -> list[tuple[int, int]]:
        if pattern and pattern[-1][0] == length:
            return [*pattern[:-1], (length, pattern[-1][1] + times)]
        return [*pattern, (length, times)]

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and open_packs and -open_packs[0][0] >= length:
            room, _, packs, pattern = heapq.heappop(open_packs)
            room = -room
            next_room = -open_packs[0][0] if open_packs else 0
            times = min(max(1, (room - next_room) // length), room // length, max(1, left // packs))
            used = min(packs, left)
            if used < packs:
                put(room, packs - used, pattern)
            put(room - times * length, used, extended(pattern, length, times))
            left -= used * times
        per_pack = sequence_length // length
        if left >= per_pack:
            put(sequence_length - per_pack * length, left // per_pack, [(length, per_pack)])
        if left % per_pack:
            put(sequence_length - left % per_pack * length, 1, [(length, left % per_pack)])
    return full + [(packs, pattern) for _, _, packs, pattern in open_packs]


def slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Where pieces go: rows of length, first rank, packs, first sequence and offset in it."""
    rows, taken, sequence = [], {}, 0
    for packs, pattern in patterns:
        offset = 0
        for length, times in pattern:
            rank = taken.get(length, 0)
            rows.append((length, rank, packs, sequence, offset))
            taken[length] = rank + packs * times
            offset += length * times
        sequence += packs
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, from 0 without gaps within each length, however many pieces share one.

    ``pieces`` must be saved, so that its partitions stay as they are: ranks are counted within
    each partition and moved up by the counts of the partitions before it.
    """
    parted = pieces.withColumn("part", F.spark_partition_id())
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parted.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    return (
        join_small(parted, cut_lineage(first), ["length", "part"])
        .withColumn("rank", F.col("first") + F.row_number().over(within) - 1)
        .drop("first", "part")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, known_words: int = KNOWN_WORDS
) -> DataFrame:
    """Packs all documents into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as unsigned 32-bit little-endian numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every document ends with
    one end mark, so null and empty texts give a piece of one id. Repeated rows are documents of
    their own. Other columns are left out; an empty table gives an empty result. Python workers
    keep the ids of up to ``known_words`` words, about 200 bytes each.
    """
    pieces = cut_lineage(tokenised_pieces(docs, tokenizer_path, sequence_length, known_words))
    # One row per length, so at most sequence_length rows reach the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = slots(pack_histogram(counts, sequence_length))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = int(table[:, 1].max(initial=0)) + 1
        keys = table[:, 0] * most + table[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            slot = table[np.searchsorted(keys, length * most + np.minimum(rank, most - 1), side="right") - 1]
            turn = rank - slot[:, 1]
            placed = {
                "sequence_id": slot[:, 3] + turn % slot[:, 2],
                "offset": slot[:, 4] + turn // slot[:, 2] * length,
            }
            kept = [batch[c] for c in PIECE_COLUMNS]
            yield pa.RecordBatch.from_arrays(
                [*kept, *map(pa.array, placed.values())], [*PIECE_COLUMNS, *placed]
            )

    return ranked_by_length(pieces).mapInArrow(place, PIECES_SCHEMA + ", sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
