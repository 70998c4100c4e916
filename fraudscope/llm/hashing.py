"""Vectorised hashes of the words and word shingles of many texts at once, in numpy.

Texts are hashed where they lie in an Arrow batch, without making Python strings. A hash of a
byte range is a difference of prefix sums, so words and longer ranges cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# An odd multiplier and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# Bytes of text hashed at a time, for which the smallest table of powers is enough; a longer text is hashed alone.
BLOCK_BYTES = (1 << 19) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that every bit depends on all others (a copy)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(BASE), of(BASE_INVERSE)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``size`` positions."""
    return _powers(1 << (19 if size <= 1 << 19 else max(21, int(size - 1).bit_length())))


def byte_values(fold_case: bool) -> np.ndarray:
    """A random-looking number for each byte; capital ASCII letters may count as small ones."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mixed(codes + np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)


FOLDED, EXACT = byte_values(True), byte_values(False)

# Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts an Arrow string column into blocks: first row, bytes, and offsets of the rows in them.

    Null texts are empty. Each block holds whole texts.
    """
    texts = pa.chunked_array([texts]).combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, side="right")) - 1)
        yield row, raw[at[row] : at[last]], at[row : last + 1] - at[row]
        row = last


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`range_hashes` takes the hash of any range; one longer than the data."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal byte ranges have equal hashes, wherever they start."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all words, and the offsets of each text's words in them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(~inside[1:] & inside[:-1])
    # A word that touches the next text is two words.
    borders = offsets[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(data))])
    cut = borders[inside[borders] & inside[borders + 1]]
    if len(cut):
        starts = np.sort(np.concatenate([starts, cut]))
        ends = np.sort(np.concatenate([ends, cut]))
    return range_hashes(prefix_sums(data, FOLDED), starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and the number of each text's first.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    counts = np.diff(offsets)
    per_text = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(per_text)])
    owner = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(firsts[-1]) - firsts[owner] + offsets[owner]
    ends = np.minimum(at + length, offsets[owner + 1])
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words) + 1)[0][: len(words)], out=sums[1:])
    return range_hashes(sums, at, ends), firsts


def distinct_counts(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct hashes in order, how often they occur in it, and the texts' offsets."""
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.concatenate([at, [len(hashes)]]))
    return hashes[at], counts, np.searchsorted(owner[at], np.arange(len(firsts)))
