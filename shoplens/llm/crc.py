"""CRC-32 of many byte spans at once, from a table of positions.

The CRC of a string is the XOR of one number per byte, which depends only on the
byte and on its distance from the string's end, and of one number for the length.
So all bytes of a buffer are looked up together and XORed span by span. Spans longer
than ``BLOCK`` are cut into blocks from their end, whose values are folded in pairs.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Distances from the end that the table covers.
BLOCK = 64


def _shifted(values: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Values moved away from the end, by as many bytes as the tables stand for."""
    out = tables[0][values & 255]
    for k in range(1, 4):
        out = out ^ tables[k][(values >> np.uint32(8 * k)) & 255]
    return out


def _one_byte() -> np.ndarray:
    """What each value of a byte adds if it is the last."""
    zero = zlib.crc32(b"\0")
    return np.array([zlib.crc32(bytes([b])) ^ zero for b in range(256)], np.uint32)


def _shift_tables() -> np.ndarray:
    """Tables that move a value by one byte: the low byte is worked in, the others
    move down."""
    byte = np.arange(256, dtype=np.uint32)
    return np.stack([_one_byte(), byte, byte << np.uint32(8), byte << np.uint32(16)])


def _positions() -> tuple[np.ndarray, np.ndarray]:
    """The table by distance and byte (distance 0, behind the end, adds nothing), and
    the tables that move a value by a block."""
    step = _shift_tables()
    rows = [np.zeros(256, np.uint32), _one_byte()]
    while len(rows) <= BLOCK:
        rows.append(_shifted(rows[-1], step))
    size = 1
    while size < BLOCK:
        step, size = np.stack([_shifted(t, step) for t in step]), 2 * size
    return np.concatenate(rows), step


_TABLE, _BY_BLOCK = _positions()
_OF_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _fold(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One value per span from those of its blocks, ``counts`` of them each."""
    tables = _BY_BLOCK
    while len(values) > len(counts):
        odd = np.flatnonzero(counts % 2)
        values = np.insert(values, (np.cumsum(counts) - counts)[odd], 0)
        values = _shifted(values[0::2], tables) ^ values[1::2]
        counts = (counts + 1) // 2
        tables = np.stack([_shifted(t, tables) for t in tables])
    return values


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each span; spans rise, hold a byte at
    least and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths, blocks = ends - starts, -(-(ends - starts) // BLOCK)
    first, nexts = starts[0], np.append(starts[1:], ends[-1])
    away = np.repeat((ends - first).astype(np.int32), nexts - starts)
    away -= np.arange(len(away), dtype=np.int32)
    np.maximum(away, 0, out=away)
    row = away if blocks.max() == 1 else np.where(away, (away - 1) % BLOCK + 1, 0)
    added = _TABLE[(row << 8) | data[first:ends[-1]]]
    long = np.flatnonzero(blocks > 1)
    if not len(long):
        return np.bitwise_xor.reduceat(added, starts - first) ^ _OF_ZEROS[lengths]
    firsts = np.cumsum(blocks) - blocks
    nth = np.arange(blocks.sum()) - np.repeat(firsts, blocks)
    cuts = np.repeat(ends - first, blocks) - (np.repeat(blocks, blocks) - nth) * BLOCK
    cuts[firsts] = starts - first
    values = np.bitwise_xor.reduceat(added, cuts)
    out = values[firsts]
    out[long] = _fold(values[np.repeat(blocks > 1, blocks)], blocks[long])
    sizes, which = np.unique(lengths, return_inverse=True)
    return out ^ np.array([zlib.crc32(bytes(n)) for n in sizes.tolist()], np.uint32)[which]
