"""Removes passages of at least ``WINDOW`` words that stand earlier too.

Hashing every window of every text would ask about as many keys as there are
words. Instead short windows are hashed at some positions only: those that fall
on a difference cover modulo ``PERIOD``. For any two positions there is a step
below the period that takes both onto the cover, so two equal long windows always
share a short one that starts on the cover in both, however they are aligned. Only
windows around such shared anchors are then compared in full.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.exchange import Exchange, distinct
from shoplens.llm.words import Words, runs, words

WINDOW = 20
PERIOD = 13
#: Every number below 13 is a difference of two of these, modulo 13.
COVER = (0, 1, 3, 9)
#: An anchor must fit into a window from any of its first 13 words on.
ANCHOR = WINDOW - PERIOD + 1


def _anchors(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors start, and their hashes."""
    place = np.arange(len(found.starts)) - np.repeat(found.bounds[:-1], np.diff(found.bounds))
    on_cover = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
    at = np.flatnonzero(on_cover & (found.left() >= ANCHOR))
    return at, runs(found.hashes(), ANCHOR)[at] if len(at) else np.zeros(0, np.uint64)


def _ask_anchors(texts: pa.Table, _: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return distinct(_anchors(words(texts.column("text")))[1])


def _windows(texts: pa.Table, known: list[np.ndarray]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, where windows around shared anchors start, their hashes and
    document ids, in the order of ids and positions."""
    found = words(texts.column("text"))
    at, anchors = _anchors(found)
    shared = at[(known[0] > 1)[np.searchsorted(distinct(anchors)[0], anchors)]] if len(at) else at
    near = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(near, np.maximum(shared - PERIOD + 1, 0), 1)
    np.add.at(near, shared + 1, -1)
    starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (found.left() >= WINDOW))
    ids = texts.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()[found.text_of()[starts]]
    order = np.argsort(ids, kind="stable")
    starts = starts[order]
    return found, starts, runs(found.hashes(), WINDOW)[starts] if len(starts) else np.zeros(0, np.uint64), ids[order]


def _ask_windows(texts: pa.Table, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    _, _, hashes, ids = _windows(texts, known)
    return distinct(hashes, ids, np.minimum)


def _remove(texts: pa.Table, known: list[np.ndarray]) -> pa.Table:
    found, starts, hashes, ids = _windows(texts, known)
    keys, first = np.unique(hashes, return_index=True)
    at = np.searchsorted(keys, hashes)
    # Ids rise, so the first of equal windows here is the earliest of this block.
    later = (np.arange(len(hashes)) != first[at]) | (known[1][at] < ids) if len(keys) else np.zeros(0, bool)
    cover = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(cover, starts[later], 1)
    np.add.at(cover, starts[later] + WINDOW, -1)
    keep = np.cumsum(cover)[:-1] == 0
    kept = []
    for k, text in enumerate(texts.column("text")):
        own = (text.as_py() or "").encode().split()
        own_keep = keep[found.bounds[k]:found.bounds[k + 1]]
        kept.append(b" ".join(own if own_keep.all() else compress(own, own_keep.tolist())))
    n = np.diff(found.bounds)
    removed = np.concatenate([[0], np.cumsum(~keep)])
    return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(n, pa.int64()),
                     "n_removed": pa.array(removed[found.bounds[1:]] - removed[found.bounds[:-1]], pa.int64()),
                     "text": pa.array(kept, pa.binary()).cast(pa.string())})


def _removed(docs: DataFrame, finish, schema: str) -> DataFrame:
    exchange = Exchange(docs)
    exchange.ask(_ask_anchors, np.add)
    exchange.ask(_ask_windows, np.minimum)
    return exchange.finish(finish, schema)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for each row of ``docs``: the text
    without the words of every window that also starts in a document with a
    smaller id, or earlier in the same one. Windows are compared as the texts
    came. The words left are joined by single spaces. Null texts are empty, and
    documents without id come last."""
    return _removed(docs, _remove, "doc_id long, n_words long, n_removed long, text string")


def _digest(texts: pa.Table, known: list[np.ndarray]) -> pa.Table:
    out = _remove(texts, known)
    digests = [hashlib.sha256(t.as_py().encode()).hexdigest() for t in out.column("text")]
    return out.drop_columns("text").append_column("kept_sha256", pa.array(digests, pa.string()))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many words repeated passages take, and the SHA-256
    of the text that is left, made where the text is so that only digests move."""
    return _removed(spark.read.parquet(f"{tables_dir}/documents.parquet"), _digest,
                    "doc_id long, n_words long, n_removed long, kept_sha256 string")
