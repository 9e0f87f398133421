"""Labelled documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    keep: Column | None = None) -> DataFrame:
    """At most ``most`` labelled documents as (text, label), picked by a hash
    of their id.

    ``labels`` has (doc_id, ``label``); rows without id or label are left out,
    and so are those that fail ``keep``. The picked ids are few by that bound,
    so they are broadcast and the documents are not shuffled.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")) \
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    if keep is not None:
        rows = rows.where(keep)
    picked = rows.groupBy("doc_id").agg(F.max("label").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .select("text", "label")
