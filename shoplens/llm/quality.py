"""Selects documents that read like a set of good ones, by importance resampling.

Words and word pairs are hashed into a fixed number of buckets. Two models, one
of the good texts and one of all texts, give each bucket a probability; the log
of their ratio, summed over a text, is the text's log weight. Adding Gumbel
noise to the log weights and keeping the largest sums draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.labelled import labelled_sample
from shoplens.llm.words import pieces, runs, text_bytes, words
from shoplens.operators.numbering import global_positions
from shoplens.session import ensure_checkpoint_dir

#: Buckets that words and word pairs are hashed into.
BUCKETS = 10_000
#: Labelled texts that the model of good texts is fitted on, at most.
MOST_LABELLED = 20_000
#: Times the mean log ratio of a text; the larger, the less chance decides.
STRENGTH = 100.0


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the text that each stands in."""
    found = words(texts, lower=True)
    single, text = found.hashes(), found.text_of()
    inside = found.left()[:-1] > 1 if len(single) else np.zeros(0, bool)
    pairs = runs(single, 2)[inside]
    buckets = np.concatenate([single, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([text, text[:-1][inside]])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts; one array per task is summed."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches):
            total += np.bincount(_grams(piece.column(0))[0], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS)
    for r in rows:
        out[r.bucket] = r.n
    return out


def log_ratios(good: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Log of each bucket's share in the good texts over its share in all."""
    return np.log((good + 1) / (good.sum() + BUCKETS)) - np.log((every + 1) / (every.sum() + BUCKETS))


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_weight, n_grams) of every document; without words 0."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            buckets, text = _grams(piece.column("text"))
            weight = np.bincount(text, ratios[buckets], piece.num_rows)
            count = np.bincount(text, minlength=piece.num_rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(weight, pa.float64()), pa.array(count)],
                ["doc_id", "log_weight", "n_grams"])

    return docs.select("doc_id", "text").mapInArrow(
        weigh, "doc_id long, log_weight double, n_grams long")


def resample(weighted: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """Draws ``share`` of the rows without replacement, in proportion to the
    exponential of ``log_weight``. The noise is a hash of ``doc_id`` and
    ``seed``, so a rerun draws the same rows; equal keys are ordered by id."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weighted.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    placed = global_positions(keyed, [F.desc("key"), F.col("doc_id")], "place", total_col="total")
    return placed.where(F.col("place") <= F.round(F.col("total") * share)).drop("place", "total")


def select_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws as large a share of all documents as the labelled ones have good
    ones, those that read like good ones first.

    The good texts are labelled documents of quality 1. Weights are per word or
    pair times ``STRENGTH``, so that length alone decides nothing; documents
    without words weigh 0. Returns the drawn documents only.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = labelled_sample(docs, labels, "quality", MOST_LABELLED).where("label = 1")
    ratios = log_ratios(gram_counts(good), gram_counts(docs))
    ensure_checkpoint_dir(spark)
    weights = log_weights(docs, ratios).withColumn(
        "log_weight", STRENGTH * F.col("log_weight") / F.greatest("n_grams", F.lit(1)))
    drawn = resample(weights, 1.0 if share is None else share)
    return drawn.select("doc_id", "log_weight")

