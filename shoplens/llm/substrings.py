"""Removes every byte that a string of ``LENGTH`` bytes covers which also starts
anywhere else.

Texts are cut into phrases at places that only the bytes around them decide, so
equal strings are cut alike but for their ends. A suffix array over phrases, made
bucket by bucket with suffixes that start with the same phrase together, tells how
many phrases from each place on stand elsewhere too. Only strings whose inner
phrases do are then compared byte for byte, by hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.exchange import Exchange, distinct
from shoplens.llm.suffixes import suffix_order
from shoplens.llm.words import mix, span_hashes, text_bytes

LENGTH = 400
#: Bytes that decide whether a phrase starts at their first one.
GRAM = 8
#: Of so many places in a row, one at least starts a phrase.
REACH = 96
#: Places whose start of a phrase an equal string decides alone, from its start.
INNER = (REACH - 1, LENGTH - GRAM - REACH + 2)
#: Phrases of a suffix that are compared.
PHRASES = 4
#: Phrases only select what to compare in full, so 48 bits name one well enough,
#: and 32 within a suffix.
_NAME = np.uint64(0xFFFFFFFFFFFF0000)
_HALF = np.uint64(32)


def _widest(values: np.ndarray, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``REACH`` values in a row."""
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        values, width = choose(values[:-step], values[step:]), width + step
    return values


def phrase_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte whether a phrase starts there: it has the least hash of
    some ``REACH`` places in a row of its text."""
    n = len(data) - GRAM + 1
    starts = np.zeros(len(data) + 1, bool)
    if n >= REACH:
        grams = np.ndarray((n,), "<u8", np.ascontiguousarray(data), 0, (1,))
        hashes = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        least = _widest(hashes, np.minimum)
        crossing = np.zeros(len(least) + 1, np.int32)
        cuts = offsets[1:-1]
        np.add.at(crossing, np.clip(cuts - REACH - GRAM + 2, 0, len(least)), 1)
        np.add.at(crossing, np.clip(cuts, 0, len(least)), -1)
        least[np.cumsum(crossing)[:-1] > 0] = 0
        around = _widest(np.pad(least, REACH - 1), np.maximum)
        starts[:n] = around[:n] == hashes
    return starts


def _phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases start, for each byte how many start before it, and the
    hashes of the phrases; the last phrase of a text has 0."""
    starts = phrase_starts(data, offsets)
    at = np.flatnonzero(starts)
    upto = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(starts, out=upto[1:])
    ends = np.append(at[1:], len(data)) if len(at) else at
    hashes = (span_hashes(data, at, ends) | np.uint64(1 << 32)) & _NAME
    last = upto[offsets[1:]] - 1
    hashes[last[upto[offsets[1:]] > upto[offsets[:-1]]]] = 0
    return at, upto, hashes


def _ask_phrases(texts: pa.Table, _: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hashes = _phrases(*text_bytes(texts.column("text")))[2]
    return distinct(hashes[hashes > 0])


def _suffixes(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases that stand elsewhere too, the keys of the suffixes that start with
    them, and the phrases that follow, up to the first that stands nowhere else."""
    keys = distinct(hashes[hashes > 0])[0]
    shared = np.zeros(len(hashes), bool)
    if len(keys):
        shared = (hashes > 0) & (counts[np.searchsorted(keys, hashes).clip(max=len(keys) - 1)] > 1)
    row = np.append(np.where(shared, hashes >> _HALF, 0), np.zeros(PHRASES, np.uint64))
    at = np.flatnonzero(shared)
    suffixes = np.stack([row[at + k] for k in range(PHRASES)], 1)
    for k in range(1, PHRASES):
        suffixes[suffixes[:, k - 1] == 0, k] = 0
    rest = np.zeros(len(at), np.uint64)
    for k in range(1, PHRASES):
        rest = mix(rest + suffixes[:, k])
    return at, (suffixes[:, 0] << _HALF) | (rest >> _HALF), suffixes[:, 1:]


def _ask_suffixes(texts: pa.Table, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    _, keys, suffixes = _suffixes(_phrases(*text_bytes(texts.column("text")))[2], known[0])
    keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return keys, np.concatenate([suffixes[first].view(np.int64), counts[:, None]], 1)


def shared_phrases(keys: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each suffix how many of its first phrases stand elsewhere too. The upper
    half of its key is its first phrase, the columns are the ones that follow, and
    the last column says how often its block has the suffix. Equal suffixes share all
    phrases; the others share most with a neighbour in a suffix array."""
    _, first, same = np.unique(keys, return_index=True, return_inverse=True)
    often = np.bincount(same, suffixes[:, -1]) > 1
    rows = np.zeros((len(first), PHRASES + 1), np.int64)
    rows[:, 0], rows[:, 1:-1] = keys[first] >> _HALF, suffixes[first, :-1]
    names = np.unique(rows, return_inverse=True)[1].reshape(-1)
    order = np.array(suffix_order(names.tolist()))
    order = order[order % (PHRASES + 1) == 0] // (PHRASES + 1)
    ordered = rows[order, :-1]
    equal = (ordered[1:] == ordered[:-1]) & (ordered[1:] > 0)
    common = np.concatenate([[0], np.cumprod(equal, 1).sum(1), [0]])
    shared = np.zeros(len(first), np.int64)
    shared[order] = np.maximum(common[1:], common[:-1])
    return np.where(often, (rows[:, :-1] > 0).sum(1), shared)[same]


def _strings(texts: pa.Table, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts, where strings start whose inner phrases
    stand elsewhere too, and their hashes."""
    data, offsets = text_bytes(texts.column("text"))
    _, upto, hashes = _phrases(data, offsets)
    at, keys, _ = _suffixes(hashes, known[0])
    shared = np.zeros(len(hashes) + 1, np.int32)
    if len(at):
        shared[at] = known[1][np.searchsorted(np.unique(keys), keys)]
    n = max(0, len(data) - LENGTH + 1)
    begin, end = upto[INNER[0]:INNER[0] + n], upto[INNER[1]:INNER[1] + n]
    maybe = shared[begin] >= np.minimum(end - begin - 1, PHRASES)
    for cut in offsets[1:-1].tolist():
        maybe[max(0, cut - LENGTH + 1):cut] = False
    starts = np.flatnonzero(maybe)
    return data, offsets, starts, span_hashes(data, starts, starts + LENGTH)


def _ask_strings(texts: pa.Table, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return distinct(_strings(texts, known)[3])


def _remove(texts: pa.Table, known: list[np.ndarray]) -> pa.Table:
    data, offsets, starts, hashes = _strings(texts, known)
    keys = np.unique(hashes)
    again = starts[known[2][np.searchsorted(keys, hashes)] > 1] if len(keys) else starts
    cover = np.zeros(len(data) + 1, np.int32)
    cover[again] += 1
    cover[again + LENGTH] -= 1
    gone = np.cumsum(cover)[:-1] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = gone[first]
    removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                     "n_removed": pa.array(np.diff(removed[offsets]), pa.int64()),
                     "n_spans": pa.array(np.diff(spans[offsets]), pa.int64()), "kept": pa.array(kept, pa.binary())})


def _removed(docs: DataFrame, finish, schema: str) -> DataFrame:
    exchange = Exchange(docs)
    exchange.ask(_ask_phrases, np.add)
    exchange.ask(_ask_suffixes, shared_phrases, (PHRASES,))
    exchange.ask(_ask_strings, np.add)
    return exchange.finish(finish, schema)


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``: the
    UTF-8 bytes without all copies of repeated strings, the first one too. As cuts
    may part a character, ``kept`` is binary. Null texts are empty; strings never
    reach from one row into another, and repeated rows count as copies."""
    return _removed(docs, _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _digest(texts: pa.Table, known: list[np.ndarray]) -> pa.Table:
    out = _remove(texts, known)
    digests = [hashlib.sha256(t.as_py()).hexdigest() for t in out.column("kept")]
    return out.drop_columns("kept").append_column("kept_sha256", pa.array(digests, pa.string()))


def document_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many bytes repeated strings take, in how many runs,
    and the SHA-256 of the bytes left."""
    return _removed(spark.read.parquet(f"{tables_dir}/documents.parquet"), _digest,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
