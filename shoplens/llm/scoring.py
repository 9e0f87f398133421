"""Scores texts by how usual their word sequences are in the whole collection.

The language model is the table of all sequences of one to three words with
their counts, spread over buckets by hash. A word counts as likely as it follows
the two words before it; if that sequence occurs only once, the word before it
and then no word decide, at ``BACKOFF`` of the value for each step back. The
values aren't normalised, so they order texts but aren't probabilities. A null text
has no words, and rows that repeat a document are counted and scored one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.exchange import Exchange, distinct
from shoplens.llm.words import runs, words

ORDER = 3
BACKOFF = 0.4
#: A sequence seen less often says nothing about other texts.
MIN_COUNT = 2
#: The top 48 bits of a hash tell sequences apart; the rest costs more than it adds.
_KEPT = np.uint64(0xFFFFFFFFFFFF0000)
#: The key under which blocks add up their number of words.
_ALL_WORDS = np.zeros(1, np.uint64)


def _sequences(texts: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Bounds of the texts, the hash of the 1, 2 ... words that end at each
    word, and how many words of its text stand before each word."""
    found = words(texts.column("text"), lower=True)
    hashes, n = found.hashes(), len(found.starts)
    before = np.arange(n) - np.repeat(found.bounds[:-1], np.diff(found.bounds))
    grams = []
    for size in range(1, ORDER + 1):
        ends = np.zeros(n, np.uint64)
        ends[size - 1:] = runs(hashes + np.uint64(size), size)
        grams.append(ends & _KEPT)
    return found.bounds, grams, before


def _count(texts: pa.Table, _: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    bounds, grams, before = _sequences(texts)
    parts = [distinct(g[before >= k]) for k, g in enumerate(grams)]
    return distinct(np.concatenate([_ALL_WORDS, *[k for k, _ in parts]]),
                    np.concatenate([bounds[-1:], *[n for _, n in parts]]))


def _score(texts: pa.Table, known: list[np.ndarray]) -> pa.Table:
    keys, counts = _count(texts, [])[0], known[0].astype(float)
    bounds, grams, before = _sequences(texts)
    seen = [counts[np.searchsorted(keys, g).clip(max=len(keys) - 1)] for g in grams]
    value = BACKOFF ** (ORDER - 1) * seen[0] / counts[0]
    for k in range(1, ORDER):
        context = np.concatenate([[1.0], seen[k - 1][:-1]])[:len(before)]
        use = (before >= k) & (seen[k] >= MIN_COUNT)
        value[use] = BACKOFF ** (ORDER - 1 - k) * seen[k][use] / context[use]
    sums = np.concatenate([[0.0], np.cumsum(np.log(value))])
    n = np.diff(bounds)
    total = sums[bounds[1:]] - sums[bounds[:-1]]
    return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(n, pa.int64()),
                     "log_score": pa.array(np.where(n > 0, total, 0.0)),
                     "per_word": pa.array(total / np.maximum(n, 1), mask=n == 0)})


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_score, per_word) for each row of ``docs``, counting
    all of them. Without words the sum is 0 and the mean null."""
    exchange = Exchange(docs)
    exchange.ask(_count, np.add)
    return exchange.finish(_score, "doc_id long, n_words long, log_score double, per_word double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under the model of all documents."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
