"""Texts rearranged so that a model learns to fill in their middle.

A text is kept as compressed frames that can be read one by one, each with the number of units
and characters up to its end. A cut after some number of units lies in one frame, and only that
frame is decompressed and divided; all others move to their new place as they are. Digests read
the frames in order, so a text of any length takes the memory of its compressed form and a frame.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.corpus import read_table

# Bytes of text in a frame; one that would end inside a unit goes on to its end.
FRAME_BYTES = 1 << 16

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
WORD_END = re.compile(rb"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])|\Z")

# What stands before the prefix, the suffix and the middle.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ANY_MARK = re.compile(rb"<[PSM]>")
ORDER = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

FRAMES = "array<struct<data: binary, units: long, chars: long>>"

Frame = tuple[bytes, int, int]


def unit_ends(data: bytes) -> np.ndarray:
    """Where the units of some text end: words with the white space before them, and white space at the end."""
    space = IS_SPACE[np.frombuffer(data, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def characters(data: bytes) -> int:
    """Code points in UTF-8 bytes: all but those that continue one."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def to_frames(text: bytes, packer: zstandard.ZstdCompressor, frame_bytes: int) -> list[Frame]:
    """Compressed frames of whole units, each with the units and characters up to its end."""
    frames, start, units, chars = [], 0, 0, 0
    while start < len(text):
        end = WORD_END.search(text, start + frame_bytes).start() if start + frame_bytes < len(text) else len(text)
        data = text[start:end]
        units, chars, start = units + len(unit_ends(data)), chars + characters(data), end
        frames.append((packer.compress(data), units, chars))
    return frames


class FramedText:
    """A text in frames, divided after given numbers of units."""

    def __init__(self, frames: list[Frame]) -> None:
        self.frames, self.packer, self.reader = frames, zstandard.ZstdCompressor(1), zstandard.ZstdDecompressor()
        self.units = [0, *(units for _, units, _ in frames)]

    def cut(self, units: int) -> tuple[int, int, int]:
        """Frame, byte in it and characters before the end of the first ``units`` units."""
        frame = bisect_left(self.units, units)
        if self.units[frame] == units:
            return frame, 0, self.frames[frame - 1][2] if frame else 0
        frame -= 1
        data = self.reader.decompress(self.frames[frame][0])
        end = int(unit_ends(data)[units - self.units[frame] - 1])
        return frame, end, (self.frames[frame - 1][2] if frame else 0) + characters(data[:end])

    def section(self, first: tuple[int, int, int], last: tuple[int, int, int]) -> list[bytes]:
        """Frames of the text between two cuts."""
        (a, skip, _), (b, end, _) = first, last
        if a == b and end <= skip:
            return []
        if a == b:
            return [self.packer.compress(self.reader.decompress(self.frames[a][0])[skip:end])]
        whole = [data for data, _, _ in self.frames[a + 1 if skip else a : b]]
        head = [self.packer.compress(self.reader.decompress(self.frames[a][0])[skip:])] if skip else []
        tail = [self.packer.compress(self.reader.decompress(self.frames[b][0])[:end])] if end else []
        return head + whole + tail


def digest(frames: list[bytes]) -> str:
    """SHA-256 of the text in some frames."""
    reader, found = zstandard.ZstdDecompressor(), hashlib.sha256()
    for data in frames:
        found.update(reader.decompress(data))
    return found.hexdigest()


def restored_digest(frames: list[bytes], form: str) -> str:
    """SHA-256 of the original text, put together again from a rearranged one."""
    if form == "plain":
        return digest(frames)
    # Marks hold no white space, so none lies across two frames of whole units.
    reader = zstandard.ZstdDecompressor()
    spans: dict[bytes, list[tuple[int, int, int]]] = {mark: [] for mark in MARKS.values()}
    mark = b""
    for k, data in enumerate(frames):
        text, start = reader.decompress(data), 0
        for found in ANY_MARK.finditer(text):
            if mark:
                spans[mark].append((k, start, found.start()))
            mark, start = found[0], found.end()
        spans[mark].append((k, start, len(text)))
    whole = hashlib.sha256()
    for name in ("prefix", "middle", "suffix"):
        for k, start, end in spans[MARKS[name]]:
            whole.update(reader.decompress(frames[k])[start:end])
    return whole.hexdigest()


def rearranged(frames: list[Frame], key: str, fixed: bool, share: int, suffix_first: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of a text; ``key`` draws its form and cuts."""
    draws = hashlib.sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[k : k + 8], 16) for k in range(0, 32, 8))
    n = frames[-1][1] if frames else 0
    if fixed or not frames or h3 % 100 >= share:
        return n, "plain", None, None, [data for data, _, _ in frames]
    form = "spm" if h4 % 100 < suffix_first else "psm"
    text = FramedText(frames)
    start, end = (text.cut(units) for units in sorted((h1 % (n + 1), h2 % (n + 1))))
    parts = {
        "prefix": text.section((0, 0, 0), start), "middle": text.section(start, end),
        "suffix": text.section(end, (len(frames), 0, 0)),
    }
    output = [x for name in ORDER[form] for x in (text.packer.compress(MARKS[name]), *parts[name])]
    return n, form, start[2], end[2] - start[2], output


def compressed_texts(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``doc_id, marked, frames``: texts in frames, and whether they hold one of the marks themselves."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(1)
        kind = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())]))
        for batch in batches:
            marked, frames = [], []
            for text in batch["text"]:
                text = (text.as_py() or "").encode()
                marked.append(ANY_MARK.search(text) is not None)
                frames.append(to_frames(text, packer, frame_bytes))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marked, pa.bool_()), pa.array(frames, kind)], ["doc_id", "marked", "frames"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"doc_id long, marked boolean, frames {FRAMES}"
    )


def fill_in_middle(
    docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42, frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Every document's text, or its prefix, suffix and middle in an order that puts the middle last.

    A share of the texts, in percent, is cut at two random units: words with the white space
    before them. Of these, ``suffix_first`` percent start with the suffix (``spm``), the others
    with the prefix (``psm``). The rest stays ``plain``, as do empty texts and texts that hold one
    of the marks. Draws depend on the seed and the doc_id alone.

    Returns ``doc_id, n`` (units), ``form, prefix_chars, middle_chars`` (null if plain),
    ``output`` (the new text as zstandard frames; joined, they are one valid file),
    ``output_sha256`` and ``restored_sha256``, the digest of the original as rebuilt from the
    output. Null texts are empty. Repeated rows give repeated results, and rows without a doc_id
    share their draws. Other columns are left out; an empty table gives an empty result.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.string(), pa.string()]
        names = ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256"]
        for batch in batches:
            rows = []
            for doc_id, marked, frames in zip(batch["doc_id"].to_pylist(), batch["marked"].to_pylist(), batch["frames"], strict=True):
                stored = [(x["data"], x["units"], x["chars"]) for x in frames.as_py()]
                key = f"{seed}:{'' if doc_id is None else doc_id}"
                n, form, prefix, middle, output = rearranged(stored, key, marked, share, suffix_first)
                rows.append((n, form, prefix, middle, output, digest(output), restored_digest(output, form)))
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], ["doc_id", *names]
            )

    return compressed_texts(docs, frame_bytes).mapInArrow(
        rearrange,
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>, "
        "output_sha256 string, restored_sha256 string",
    )


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms, cuts and digests of all documents, rearranged to learn filling in their middle."""
    return fill_in_middle(read_table(spark, tables_dir, "documents")).drop("output")
