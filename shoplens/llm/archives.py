"""Keeps web pages in WARC archives, each payload once.

Of the pages with equal payloads, the one with the largest id is written as a response
with its payload. The others become revisit records, which name that page and carry its
digest, but no payload. Null pages have an empty payload. Rows that repeat the largest
id are responses too; pages without an id are only if no other page has their payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.settings import with_setting
from shoplens.llm.warc import WarcSource
from shoplens.session import ensure_checkpoint_dir, fresh_folder

#: Smaller payloads are always written in full.
MIN_REVISIT_BYTES = 0
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
_URN = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as archives state it. Each 5 hex digits make 4 digits of base
    32, whose values are then written with the letters A-Z and the digits 2-7."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Archive records of pages (page_id, url, html).

    Only payloads that occur more than once are joined back, so that one payload on
    many pages is counted where it is read, and most pages meet no shuffle if those
    payloads are few enough to be broadcast."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumns({"digest": base32_sha1(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    joined = rows.join(repeated.drop("pages"), "digest", "left")
    revisit = F.col("kept_id").isNotNull() & ~F.col("kept_id").eqNullSafe(F.col("page_id"))
    urn = lambda c: F.concat(F.lit(_URN), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        urn("page_id").alias("record_id"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.col("url").alias("target_uri"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(revisit, urn("kept_id")).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Adds the pages to the archives in ``folder``."""
    pages.sparkSession.dataSource.register(WarcSource)
    page_records(pages, min_revisit_bytes).write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of all archived
    pages. Sizes and digests of responses are taken anew from their payloads."""
    spark.dataSource.register(WarcSource)
    page = lambda c: F.expr(f"try_cast(substr({c}, {len(_URN) + 1}) as bigint)")
    names = ["record_id", "record_type", "payload_digest", "refers_to"]

    def records(kind: str, *more: str) -> DataFrame:
        return spark.read.format("warc").schema(", ".join(f"{c} string" for c in names) + ", " + ", ".join(more)) \
            .load(folder).where(F.col("record_type") == kind)

    full = records("response", "payload binary").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
    again = records("revisit", "payload_bytes long").select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1)
        .alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
    return full.unionByName(again)


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes all pages to archives in ``folder``, or a new one, and reads them back."""
    target = folder or fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), target)
    ensure_checkpoint_dir(spark)
    with with_setting(spark, PUSHDOWN, "true"):
        return read_archives(spark, target).checkpoint()
