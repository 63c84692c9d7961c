"""Words and hashes of many texts at once, over the bytes of an Arrow string column.

All texts of a slice lie in one byte array, so splitting, hashing and
counting are a few numpy passes instead of a Python loop over words. Words
are runs of bytes other than space and 0x09-0x0D; UTF-8 never uses those
bytes inside a character, so the split is the same as on code points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(20240229)
BYTE_CODE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Texts:
    """The bytes of several texts and where each begins; ``offsets`` has one more entry than texts."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Spans of words, text by text; the words of text i are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in slices of about ``max_bytes``; a longer text is a slice of its own. Null is empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        part = offsets[at : to + 1]
        yield Texts(data[part[0] : part[-1]], part - part[0])
        at = to


def over_slices(column: pa.Array, step: Callable[[Texts], pa.Array], kind: pa.DataType) -> pa.Array:
    """``step`` on each slice of the column, put together as one array."""
    parts = [step(texts).cast(kind) for texts in text_slices(column)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def split_words(texts: Texts) -> Words:
    solid = ~IS_SPACE[texts.data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[edges] = solid[edges]
    ends[edges[1:] - 1] = solid[edges[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    power, _ = _powers_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's content, wherever the span lies."""
    _, inverse = _powers_to(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    data = LOWER[texts.data] if lower else texts.data
    return span_hashes(running_hash(BYTE_CODE[data]), words.start, words.end)


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n neighbouring entries; entry i covers i to i + n - 1."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = (out + hashes[k : k + size]) * np.uint64(BASE)
    return mix(out)


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices first[i], first[i] + 1, ... for sizes[i] places, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
