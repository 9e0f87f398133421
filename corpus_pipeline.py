"""Turns raw documents into a training corpus, stage by stage.

Each stage takes what the one before kept and decides for itself; its result is
written as Parquet and read again, so a later failure repeats no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, lines, mixing, simhash, toxicity
from shoplens.llm.settings import with_setting
from shoplens.session import fresh_folder

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000
#: Puts documents without an id behind all others.
LAST_ID = 2**63 - 1


def short_batches(spark: SparkSession) -> None:
    """Has Spark hand at most ``TEXTS_AT_ONCE`` texts at once to a Python worker,
    which holds a batch whole. A smaller setting stays."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, TEXTS_AT_ONCE)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that score as toxic."""
    short_batches(spark)
    words = toxicity.learned_words(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity("text", words) < toxicity.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts repeated runs of lines from all places but the first. Documents that
    are nothing but such runs go; ``n_chars`` follows the text. Documents without
    an id come last, told apart by their texts."""
    short_batches(spark)
    was_blank = F.trim(F.coalesce("text", F.lit(""))) == ""
    placed = docs.withColumns({"_was_blank": was_blank, "_id": F.col("doc_id"),
                               "doc_id": F.coalesce("doc_id", F.lit(LAST_ID))})
    cut = lines.drop_repeated_lines(placed).withColumn("doc_id", F.col("_id"))
    left = cut.where(F.col("_was_blank") | F.col("text").rlike("[^ \\t-\\r]")).drop("_was_blank")
    return left.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: one with the smallest id, or
    one without if none has an id. Equal rows count as copies too."""
    short_batches(spark)
    # A hash passes over nulls, so it takes in where they are.
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns]))
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")) \
        .groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("group"), F.count("*").alias("copies"))
    named = groups.join(rows.select("_row", "doc_id").distinct(), "_row").checkpoint()
    kept = named.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "copies")).alias("kept")).select("kept.*").checkpoint()
    repeated = kept.where("copies > 1").select("_row")
    extra = named.join(kept, "_row", "left_anti").select("_row").unionByName(repeated)
    left = rows.join(extra, "_row", "left_anti")
    if not repeated.isEmpty():
        left = left.unionByName(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return left.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that hold benchmark items."""
    short_batches(spark)
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives each document the rate at which to use it in training."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return mixing.mixing_rates(docs, labels, "lang", mixing.LANGUAGE_TARGETS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's rows. The
    batch size that the stages set is put back at the end."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    with with_setting(spark, BATCH_ROWS, spark.conf.get(BATCH_ROWS)):
        for k, (_, stage) in enumerate(STAGES):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    return docs
