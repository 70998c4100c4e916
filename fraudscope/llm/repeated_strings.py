"""Removing every long string that occurs more than once in a corpus, byte by byte.

A suffix array of all texts would show repeated strings as neighbours, but it has a row for
every byte. Here suffixes are sorted in the same way, in far fewer rows:

1. Each window of the minimum length is filed under its rarest-looking part, the shorter string
   in it with the smallest hash. Equal windows are filed alike, and neighbours mostly share
   their part, so a run of them is one row.
2. Runs whose part occurs nowhere else are done. Runs with equal bytes are covered at once.
3. The texts of the other runs are range-partitioned by part, which is the leading token of
   their suffixes; Spark samples the splitters. Each task sorts its suffixes by multikey
   quicksort, token after token, and what is still equal at the minimum length is repeated.
4. Parts with more text than one task should sort are split by their next tokens: each suffix is
   a row with its tokens as sort keys, Spark samples splitters over all of them, and tasks compare
   neighbours, also across the borders between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.corpus import read_table
from fraudscope.llm.hashing import EXACT, prefix_sums, range_hashes, text_blocks
from fraudscope.llm.tiles import limited
from fraudscope.session import cut_lineage, work_path

# Suffixes are compared in tokens of this many bytes.
TOKEN_BYTES = 100

# Texts are searched in stretches of so many bytes. Long loops make runs of at most so many windows.
STRETCH_BYTES = 1 << 18
LOOP_WINDOWS = 4096

# Bytes sorted together for one part at most, and for several small parts.
PART_BYTES = 2 << 20
BYTES_AT_ONCE = 1 << 19

DOCUMENT = ["doc_id", "text_hash"]


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder."""
    path = work_path(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sliding(values: np.ndarray, width: int, best: np.ufunc, neutral: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, in three passes whatever the width."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, neutral, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(rows, width)
    upto = best.accumulate(table, axis=1).ravel()
    onward = best.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = max(len(values) - width + 1, 0)
    return best(onward[:count], upto[width - 1 : width - 1 + count])


def stretches(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts texts into stretches of bounded size: first row, place in its text, bytes and offsets.

    A long text's stretches overlap so that each window of ``length`` bytes lies in exactly one.
    """
    for row, data, offsets in text_blocks(texts, STRETCH_BYTES):
        if len(data) <= STRETCH_BYTES:
            yield row, 0, data, offsets
            continue
        for at in range(0, len(data) - length + 1, STRETCH_BYTES):
            part = data[at : at + STRETCH_BYTES + length - 1]
            yield row, at, part, np.array([0, len(part)])


def digests(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Cryptographic hashes of byte ranges; unlike sums of powers they have no known collisions."""
    raw = data.tobytes()
    found = b"".join(hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(begins.tolist(), ends.tolist(), strict=True))
    return np.frombuffer(found, np.int64)


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows of ``length`` bytes that are filed under the same part.

    ``text`` is the text's number, ``start`` the first window's place in it, ``windows`` their
    number, ``whole`` a hash of all their bytes. ``loops`` marks parts that repeat close by, so
    that windows of one run may equal each other.
    """
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    part = length // 2
    reach = length - part + 1
    names = ("text", "start", "windows", "part", "whole", "loops")
    if len(data) < length:
        return {n: np.zeros(0, np.int64) for n in names}
    sums = prefix_sums(data, EXACT)
    at = np.arange(len(data) - part + 1)
    hashes = range_hashes(sums, at, at + part) >> np.uint64(1)
    windows = np.zeros(len(data) - length + 1, bool)
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        if last - first >= length:
            windows[first : last - length + 1] = True
        # Parts across two texts are none.
        hashes[max(last - part + 1, 0) : last] = none
    least = np.where(windows, sliding(hashes, reach, np.minimum, none), none)
    border = np.zeros(len(least), bool)
    border[offsets[:-1][offsets[:-1] < len(least)]] = True
    begins = np.flatnonzero(np.diff(least, prepend=none) != 0 if len(least) else border)
    begins = np.union1d(begins, np.flatnonzero(border))
    ends = np.append(begins[1:], len(least))
    real = windows[begins]
    begins, ends = begins[real], ends[real]
    long = ends - begins > LOOP_WINDOWS
    if long.any():
        cuts = np.concatenate([np.arange(a + LOOP_WINDOWS, b, LOOP_WINDOWS) for a, b in zip(begins[long], ends[long], strict=True)])
        begins, ends = np.sort(np.append(begins, cuts)), np.sort(np.append(ends, cuts))
    # A part is used if it is the least of a window around it; two used ones side by side loop.
    around = np.concatenate([np.zeros(reach - 1, np.uint64), np.where(windows, least, 0), np.zeros(reach - 1, np.uint64)])
    used = np.flatnonzero(hashes == sliding(around, reach, np.maximum, 0)[: len(hashes)])
    looping = hashes[used[1:]][(hashes[used[1:]] == hashes[used[:-1]]) & (np.diff(used) <= reach)]
    text = np.searchsorted(offsets, begins, side="right") - 1
    return {
        "text": text,
        "start": begins - offsets[text],
        "windows": ends - begins,
        "part": least[begins].view(np.int64),
        "whole": digests(data, begins, ends - 1 + length),
        "loops": np.isin(least[begins], looping),
    }


def multikey_ties(count: int, token: Callable[[int, np.ndarray], np.ndarray], depth: int) -> np.ndarray:
    """Of ``count`` suffixes, those that share their first ``depth`` tokens with another.

    Multikey quicksort: suffixes are split by one token, then each group of equals by the next,
    and those that are alone in their group are done. ``token(level, suffixes)`` gives the keys.
    """
    tied, group = np.arange(count), np.zeros(count, np.int64)
    for level in range(depth):
        if not len(tied):
            break
        key = token(level, tied)
        order = np.lexsort((key, group))
        tied, group, key = tied[order], group[order], key[order]
        new = np.ones(len(tied) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        together = ~(new[:-1] & new[1:])
        tied, group = tied[together], np.cumsum(new[:-1])[together]
    return np.sort(tied)


def suffixes_of(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, Callable[[int, np.ndarray], np.ndarray]]:
    """All windows of the rows' pieces: their row, their place in it, and a function for their tokens.

    Token 0 tells where in the window its part lies, the others hash ``TOKEN_BYTES`` bytes each.
    """
    part_bytes = length // 2
    ((_, data, offsets),) = text_blocks(rows["piece"].combine_chunks(), 1 << 62)
    sums = prefix_sums(data, EXACT)
    parts = rows["part"].to_numpy()
    windows = rows["windows"].to_numpy()
    row = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = place + offsets[row]
    at = np.arange(len(data) - part_bytes + 1)
    hashes = (range_hashes(sums, at, at + part_bytes) >> np.uint64(1)).view(np.int64)
    owner = np.searchsorted(offsets, at, side="right") - 1
    places = np.flatnonzero(hashes == parts[owner])
    lead = places[np.searchsorted(places, start)] - start

    def token(level: int, suffixes: np.ndarray) -> np.ndarray:
        if level == 0:
            return lead[suffixes]
        first = start[suffixes] + (level - 1) * TOKEN_BYTES
        return range_hashes(sums, first, np.minimum(first + TOKEN_BYTES, start[suffixes] + length)).view(np.int64)

    return row, place, token


def tokens_of(length: int) -> int:
    return 1 + -(-length // TOKEN_BYTES)


def repeated_suffixes(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Byte ranges of the rows' documents covered by suffixes that repeat among the rows' texts."""
    row, place, token = suffixes_of(rows, length)
    parts = rows["part"].to_numpy()
    tied = multikey_ties(len(row), lambda k, x: token(k - 1, x) if k else parts[row[x]], 1 + tokens_of(length))
    row, place = row[tied], place[tied]
    new = np.ones(len(row) + 1, bool)
    new[1:-1] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    begins, ends = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    base = rows["start"].to_numpy()[row[begins]]
    documents = rows.select(DOCUMENT).take(pa.array(row[begins])).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [*(c.combine_chunks() for c in documents.columns), pa.array(base + place[begins]), pa.array(base + place[ends] + length)],
        [*DOCUMENT, "first", "last"],
    )


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroups rows sorted by part so that no part is divided."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for whole in batches:
        for k in range(0, whole.num_rows, 256):
            rows = whole.slice(k, 256)
            keys = rows["part"].to_numpy()
            before = np.concatenate([keys[:1] if last is None else last, keys[:-1]])
            borders = np.flatnonzero(keys != before)
            last = keys[-1:]
            if size >= BYTES_AT_ONCE and len(borders):
                yield pa.Table.from_batches([*held, rows.slice(0, borders[0])])
                rows, held, size = rows.slice(borders[0]), [], 0
            held.append(rows)
            size += pc.sum(pc.binary_length(rows["piece"])).as_py() or 0
    if held:
        yield pa.Table.from_batches(held)


def sorted_suffixes(pieces: DataFrame, length: int) -> DataFrame:
    """Byte ranges like those of :func:`repeated_suffixes`, one for each suffix, for parts of any size.

    The place of a suffix is its last sort key, so many equal suffixes are dealt to several tasks
    too. Each task also returns its first and last suffix, and those that are equal across tasks repeat.
    """
    place = [*DOCUMENT, "first"]
    columns = "doc_id long, text_hash long, first long, part long, tokens array<long>"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                rows = pa.Table.from_batches([batch.slice(k, 256)])
                row, at, token = suffixes_of(rows, length)
                every = np.arange(len(row))
                tokens = np.stack([token(level, every) for level in range(tokens_of(length))], 1)
                lists = pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * tokens.shape[1], tokens.ravel())
                documents = [c.combine_chunks() for c in rows.select(DOCUMENT).take(pa.array(row)).columns]
                first, part = rows["start"].to_numpy()[row] + at, rows["part"].to_numpy()[row]
                yield pa.RecordBatch.from_arrays([*documents, pa.array(first), pa.array(part), lists], [*place, "part", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in filter(lambda b: b.num_rows, batches):
            rows = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks().to_batches()[0]
            keys = np.column_stack([rows["part"].to_numpy(), rows["tokens"].flatten().to_numpy().reshape(rows.num_rows, -1)])
            same = (keys[1:] == keys[:-1]).all(1)
            tied = np.append(same, False) | np.append(False, same)
            border = np.zeros(len(keys), bool)
            border[0] = before is None
            chosen = pa.array(np.flatnonzero(tied | border))
            flags = [pa.array(x).take(chosen) for x in (tied, border)]
            yield pa.RecordBatch.from_arrays([*rows.take(chosen).columns, *flags], [*rows.schema.names, "repeats", "border"])
            before = rows.slice(rows.num_rows - 1)
        if before is not None:
            flags = [pa.array([False]), pa.array([True])]
            yield pa.RecordBatch.from_arrays([*before.columns, *flags], [*before.schema.names, "repeats", "border"])

    suffixes = saved(pieces.mapInArrow(spread, columns), "suffixes")
    keys = ["part", "tokens", *place]
    compared = cut_lineage(
        suffixes.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
            compare, columns + ", repeats boolean, border boolean"
        )
    )
    borders = compared.filter("border").drop("repeats", "border").distinct()
    across = borders.join(borders.groupBy("part", "tokens").count().filter("count > 1"), ["part", "tokens"], "left_semi")
    return compared.filter("repeats").select(*place).union(across.select(*place)).withColumn("last", F.col("first") + length)


def repeated_ranges(texts: DataFrame, length: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id, text_hash, first, last`` of byte ranges that repeated strings of ``length`` bytes cover.

    Ranges of one document may overlap. Parts with more than ``part_bytes`` of text are sorted by several tasks.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, data, offsets in stretches(batch["text"], length):
                runs = window_runs(data, offsets, length)
                runs["start"] = runs["start"] + at
                documents = batch.select(DOCUMENT).take(pa.array(row + runs.pop("text")))
                yield pa.RecordBatch.from_arrays([*documents.columns, *map(pa.array, runs.values())], [*DOCUMENT, *runs])

    runs = saved(
        texts.mapInArrow(file, "doc_id long, text_hash long, start long, windows long, part long, whole long, loops boolean"),
        "window-runs",
    )
    repeated = runs.groupBy("part").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).filter("n > 1 or loops")
    repeated = runs.join(repeated.select("part"), "part")
    wholes = cut_lineage(
        repeated.groupBy("part", "whole").agg(
            F.count("*").alias("copies"), F.max("loops").alias("loops"),
            F.min(F.struct(*DOCUMENT, "start", "windows")).alias("at"),
        )
    )
    copied = repeated.join(wholes.filter("copies > 1").select("part", "whole"), ["part", "whole"], "left_semi").select(
        *DOCUMENT, F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1 + length).alias("last")
    )
    unlike = wholes.groupBy("part").agg(
        F.count("*").alias("n"), F.max("loops").alias("loops"), F.sum(F.col("at.windows") + length - 1).alias("bytes")
    ).filter("n > 1 or loops")
    sought = wholes.join(unlike.select("part", (F.col("bytes") > part_bytes).alias("frequent")), "part").select(
        "part", "frequent", "at.*"
    )
    by_document = cut_lineage(
        sought.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("part", "frequent", "start", "windows")).alias("runs"))
    )
    involved = limited(texts, by_document.select(*DOCUMENT), DOCUMENT, "left_semi").dropDuplicates(DOCUMENT)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = (batch["text"][row].as_py() or "").encode()
                found = pa.RecordBatch.from_struct_array(batch["runs"][row].values)
                for k in range(0, len(found), 4096):
                    runs = found.slice(k, 4096)
                    start, windows = runs["start"].to_numpy(), runs["windows"].to_numpy()
                    pieces = [text[a : a + n - 1 + length] for a, n in zip(start, windows, strict=True)]
                    documents = batch.select(DOCUMENT).take(pa.array(np.full(len(runs), row)))
                    yield pa.RecordBatch.from_arrays(
                        [*documents.columns, *runs.columns, pa.array(pieces, pa.binary())], [*DOCUMENT, *runs.schema.names, "piece"]
                    )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_parts(batches):
            yield repeated_suffixes(rows, length)

    documents = "doc_id long, text_hash long"
    pieces = saved(
        involved.join(by_document, DOCUMENT).mapInArrow(
            cut_out, f"{documents}, part long, frequent boolean, start long, windows long, piece binary"
        ),
        "pieces",
    )
    found = (
        pieces.filter("not frequent").repartitionByRange("part").sortWithinPartitions("part")
        .mapInArrow(sort, f"{documents}, first long, last long")
    )
    return copied.union(found).union(sorted_suffixes(pieces.filter("frequent"), length))


def without_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8; strings lie within one document each, and may overlap. Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (separate stretches removed), ``kept`` (the
    remaining bytes) and ``kept_sha256``. Null texts are empty. Rows that repeat in full cover
    each other. Long texts are searched in stretches, so a task needs a few times their size. Rows without a doc_id take part like others. Other columns are left out; an
    empty table gives an empty result.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    ranges = repeated_ranges(texts, length).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for ranges in batch["ranges"]:
                parts = pa.RecordBatch.from_struct_array(ranges.values)
                first, last = parts["first"].to_numpy(), parts["last"].to_numpy()
                order = np.argsort(first, kind="stable")
                first, last = first[order], np.maximum.accumulate(last[order])
                new = np.append(True, first[1:] > last[:-1])
                merged.append(np.stack([first[new], last[np.append(np.flatnonzero(new)[1:] - 1, len(last) - 1)]], 1).ravel())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(merged, pa.list_(pa.int64()))], [*DOCUMENT, "spans"])

    spans = cut_lineage(ranges.mapInArrow(merge, "doc_id long, text_hash long, spans array<long>"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 512) for whole in batches for k in range(0, whole.num_rows, 512)):
            rows = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                text, spans = text.as_py().encode(), spans.as_py() or []
                edges = [0, *spans, len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(text), len(text) - len(kept), len(spans) // 2, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 3 + [pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return limited(texts, spans, DOCUMENT, "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without strings of 400 bytes that occur more than once."""
    return without_repeated_strings(read_table(spark, tables_dir, "documents")).drop("kept")
