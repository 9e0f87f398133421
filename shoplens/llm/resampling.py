"""Draws documents that resemble a target, by importance resampling.

Features are runs of words, hashed into buckets by their CRC-32. A bucket's gain is
the logarithm, in thousandths, of how much larger its share is in the target than in
all documents. A document's weight is the sum of the gains of its features. Gumbel
noise is added to the weights, and the largest sums are drawn: that picks documents
without replacement in proportion to their weights.

Everything is counted in whole numbers, so a rerun gives the same result on any
cluster. A null text has no words. A null id gets the noise of an empty id and comes
last among ties; rows that repeat an id are drawn one by one. Without documents, or
without target texts, the result is empty, or led by the raw shares alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.crc import span_crcs
from shoplens.llm.words import PIECE, pieces, text_bytes
from shoplens.operators.numbering import global_positions

BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 1
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

_GAP = 32


def _letters() -> np.ndarray:
    """Digits, letters in lower case and all bytes beyond ASCII stay; others are gaps."""
    out = np.full(256, _GAP, np.uint8)
    kept = np.r_[48:58, 65:91, 97:123, 128:256]
    out[kept] = kept
    out[65:91] += 32
    return out


_LETTERS = _letters()


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words, buckets, texts) of all runs of 1 to ``longest`` words, in parts that
    need memory for about ``PIECE`` bytes at a time."""
    empty, space = (pa.scalar(b, pa.large_binary()) for b in (b"", b" "))
    ended = pc.binary_join_element_wise(texts.cast(pa.large_binary()).fill_null(b""), empty, space)
    data, offsets = text_bytes(ended)
    data = _LETTERS[data]
    inside = data != _GAP
    after = np.zeros(len(data), bool)
    after[1:] = inside[:-1] & ~inside[1:]
    text = np.searchsorted(offsets, np.flatnonzero(after), "right") - 1
    data = data[inside | after]  # each word, and one gap behind it
    ends = np.flatnonzero(data == _GAP)
    starts = np.append(0, ends[:-1] + 1)[:len(ends)]
    i = 0
    while i < len(ends):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, "right")))
        for n in range(1, longest + 1):
            for k in range(i, min(i + n, j)):  # runs from every nth word on don't overlap
                at = np.arange(k, min(j, len(ends) - n + 1), n)
                whole = text[at] == text[at + n - 1]
                crcs = span_crcs(data, starts[at], ends[at + n - 1])
                yield n, (crcs[whole] % np.uint32(buckets)).astype(np.int64), text[at[whole]]
        i = j


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task adds up its
    own; the driver gets one number per bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches):
            for _, found, _ in _features(piece.column("text"), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    out[[r.bucket for r in rows]] = [r.n for r in rows]
    return out


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, one added to every count."""
    more_target, more_raw = float(target.sum() + len(target)), float(raw.sum() + len(raw))
    return np.array([math.floor(1000 * math.log((t + 1.0) * more_raw / ((s + 1.0) * more_target)))
                     for t, s in zip(target.tolist(), raw.tolist())], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            n = piece.num_rows
            words, features, weight = np.zeros((3, n), np.int64)
            for size, found, text in _features(piece.column("text"), longest, len(gains)):
                each = np.bincount(text, minlength=n)
                features += each
                words += each * (size == 1)
                np.add.at(weight, text, gains[found])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def draw(weighted: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
         seed: int = SEED) -> DataFrame:
    """``weighted`` with ``score``, the weight plus noise from a hash of the id, and
    ``rank``: 1, 2, 3 ... for the highest scores among documents of at least
    ``min_words`` words, ``percent`` of them rounded down, and null for all others."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = weighted.withColumns({"score": F.col("weight") + noise, "_able": F.col("n_words") >= min_words})
    placed = global_positions(scored, [F.desc("_able"), F.desc("score"), F.asc_nulls_last("doc_id"),
                                       F.col("n_features"), F.col("n_words"), F.col("weight")], "_place")
    able = placed.where("_able").count()
    taken = F.col("_able") & (F.col("_place") <= able * percent // 100)
    return placed.withColumn("rank", F.when(taken, F.col("_place"))).drop("_able", "_place")


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a tenth of the documents of 20 words and more, those that read like the
    benchmark texts first. Returns every document with its weight, score and rank."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    return draw(weights(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")
