"""Deletes runs of lines that stand earlier in the collection too.

Each document is a sequence of lines; blank ones don't count. A run of lines is
deleted if the same lines follow each other at an earlier place, by document id
and then by line, however short they are: short lines repeated all over a source
are boilerplate as well. ``min_words`` spares runs that have fewer words in full
length.

Not every run has to be looked up for that. Each part of a repeated run is
repeated too, and parts with just enough words cover it: the shortest ones that
start at each line, and the shortest ones that end at each line. As every line has
a word, they have at most ``min_words`` lines, so one grouping of them by hash
finds what all repeated runs of any length cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Words that a repeated run needs to be deleted; every line that isn't blank has one.
MIN_WORDS = 1

_RUN = ("doc_id", "text_hash", "line", "lines")


def _filled(text: str | Column) -> Column:
    """The lines of a text that aren't blank."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))


def short_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, line, lines, name): the shortest runs of ``min_words``
    words from each line on and up to each line, by first line, from 0, and number
    of lines. Equal runs have equal names. The hash keeps texts apart that share a
    document id."""
    most = max(min_words, 1)
    content = F.transform(_filled("text"), lambda line: F.struct(
        F.xxhash64(line).alias("name"), F.size(F.split(F.trim(line), "[ \\t-\\r]+")).alias("words")))
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), content.alias("all"))
    ahead = texts.select("doc_id", "text_hash", F.posexplode(
        F.transform("all", lambda _, i: F.slice("all", i + 1, most))).alias("line", "ahead"))
    runs = ahead.select("*", F.explode(F.sequence(F.lit(1), F.size("ahead"))).alias("lines")) \
        .withColumn("run", F.slice("ahead", 1, F.col("lines"))) \
        .withColumn("words", F.aggregate("run.words", F.lit(0), lambda a, b: a + b))
    spare = F.greatest(F.col("run")[0]["words"], F.element_at("run", -1)["words"])
    return runs.where((F.col("words") >= most) & (F.col("words") - spare < most)) \
        .select(*_RUN, F.xxhash64("run.name").alias("name"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, line, lines): runs to delete. Longer repeated runs
    come as several runs that overlap."""
    runs = short_runs(docs, min_words)
    originals = runs.groupBy("name").agg(F.min(F.struct(*_RUN)).alias("first")).select("first.*")
    return runs.drop("name").join(originals, list(_RUN), "left_anti")


_BLANK = re.compile(r"[ \t-\r]*", re.ASCII)


@F.pandas_udf(StringType())
def _without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The texts without the given runs of lines; blank lines stay."""
    for texts, all_runs in batches:
        out = []
        for text, runs in zip(texts, all_runs, strict=True):
            if text is None or runs is None:
                out.append(None)
                continue
            kept, line, until = [], -1, 0
            ends = {}
            for run in runs:
                ends[run["line"]] = max(ends.get(run["line"], 0), run["line"] + run["lines"])
            for content in text.split("\n"):
                if _BLANK.fullmatch(content):
                    kept.append(content)
                    continue
                line += 1
                until = max(until, ends.get(line, 0))
                if line >= until:
                    kept.append(content)
            out.append("\n".join(kept))
        yield pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text`` in all places
    but the first. Other columns and the number of rows stay. Rows without id or
    text, and repeated rows of one document, are left as they are."""
    runs = repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_hash")) \
        .agg(F.collect_set(F.struct("line", "lines")).alias("_runs"))
    marked = docs.join(runs, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    cut = _without(F.when(F.col("_runs").isNotNull(), F.col("text")), "_runs")
    return marked.withColumn("text", F.coalesce(cut, "text")).select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, remaining text and remaining number of lines of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).withColumn("n_lines", F.coalesce(F.size(_filled("text")), F.lit(0)))
