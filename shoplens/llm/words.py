"""Words of many texts at once, as 64-bit numbers.

Texts come as an Arrow column. Their UTF-8 bytes are cut into words at ASCII
white space, and each word gets a hash from running sums over the bytes, so no
Python object is made per word. Work arrays cover about ``PIECE`` bytes at a
time, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each number over all 64."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the step and of its inverse, as many as the longest piece needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            self.up, self.down = _powers(_STEP, 2 * n + 1), _powers(_STEP_BACK, 2 * n + 1)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of consecutive texts: word i of the piece covers the bytes
    ``starts[i]:ends[i]`` of ``data``; text t has the words
    ``bounds[t]:bounds[t + 1]`` and the bytes ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def text_of(self) -> np.ndarray:
        """For each word the text it stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def left(self) -> np.ndarray:
        """For each word the number of words from it to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.starts))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[start:end]``, given in rising order of
    start and end."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + PIECE, "right")))
        up, down = _POWERS.upto(int(ends[j - 1] - base))
        sums = np.zeros(ends[j - 1] - base + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:ends[j - 1]]] * up[:len(sums) - 1], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        i = j
    return mix(out)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """The words of the texts; with ``lower``, A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    first, last = ~gap[1:-1], ~gap[1:-1]
    first &= gap[:-2]
    last &= gap[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[cuts] = ~gap[cuts + 1]
    last[cuts - 1] = ~gap[cuts]
    starts = np.flatnonzero(first)
    return Words(data, offsets, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """For each word but the last n - 1, a hash of the n words from it on."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + hashes[k:k + size]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = 4 * PIECE) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        i = 0
        while i < batch.num_rows:
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(i, j - i)
            i = j
