"""Vectorised word splitting and hashing for columns of text.

A batch of texts is scanned as one byte array: words, their 64-bit hashes and
the hashes of word windows come out of a few array passes, whatever the
length of a single text. Equal words always get equal hashes; different ones
collide with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEP = 0xD6E8FEB86659FD93
_BLOCK = 1 << 19
SLICE_BYTES = 4 << 20

#: Separators: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[0x41:0x5B] += 32

_BYTE_VALUES = np.random.default_rng(20240607).integers(0, _MASK, 256, dtype=np.uint64, endpoint=True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of a column of texts, in order.

    data: the texts' bytes (folded); starts, ends: byte range of each word;
    hashes: its hash; first: index of each text's first word, and the count;
    bounds: byte offset of each text in data, and the end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's offset; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: np.ndarray = SAME_CASE) -> Words:
    data, bounds = text_bytes(texts)
    if fold is not SAME_CASE:
        data = fold[data]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~separators[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    before[bounds] = False  # texts lie next to each other without a separator
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(n + 1, bool)
    after[:n] = inside[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, bounds)
    return Words(data, starts, ends, span_hashes(data, starts, ends), first, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; the ranges are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + _BLOCK, "right"))
        if j <= i:  # a single word longer than a block
            word = data[base : ends[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        piece = _BYTE_VALUES[data[base : ends[j - 1]]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _UP[: len(piece)], out=sums[1:])
        lo, hi = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[hi] - sums[lo]) * _DOWN[lo])
        i = j
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every `width` consecutive words, over text borders too; see
    `whole_windows`. Windows of doubling widths are combined, so the cost
    grows with the logarithm of the width."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    have, done, power, size, left = None, 0, hashes, 1, width
    while left:
        if left & 1:
            if have is None:
                have, done = power, size
            else:
                m = min(len(have), len(power) - done)
                have = have[:m] * np.uint64(pow(_STEP, size, 1 << 64)) + power[done : done + m]
                done += size
        left >>= 1
        if left:
            power = power[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + power[size:]
            size *= 2
    return mix(have[:n])


def whole_windows(words: Words, width: int) -> np.ndarray:
    """First words of the windows that lie in one text."""
    keep = np.repeat(words.first[1:], words.counts()) - np.arange(len(words.hashes)) >= width
    return np.flatnonzero(keep)


def cover(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in a window that starts at one of `starts`."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds `limit` bytes of text at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        i = 0
        while i < len(ends):
            base = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(i, j - i)
            i = j


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as a column that Spark can hold (its integers are signed)."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))
