"""Order totals merged from batches of order lines.

Two Parquet tables are partitioned by ranges of order ids. ``lines`` keeps every distinct
line and is only added to; ``totals`` has one row per order. A merge adds the lines that
are new, then sums the orders of the touched ranges from their lines and replaces those
ranges. So a merge that stops anywhere is put right by running it again, and batches that
overlap or come twice change nothing. Ids grow over time: a batch touches few ranges,
however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import line_value, total
from shoplens.schemas import ORDER_LINES
from shoplens.sources.files import path_exists
from shoplens.streaming.common import StreamSource, read_stream, run_until_caught_up, state_folder

#: Orders in a range; null ids have one of their own.
RANGE = 1_000_000
_LINES = "item_id long, order_id long, quantity int, unit_price decimal(18,2), range long"
_TOTALS = "order_id long, amount decimal(38,2), line_count long, range long"


def _stored(touched: DataFrame, path: str, schema: str) -> DataFrame:
    """Rows of a table that lie in the ranges of ``touched``, which has few rows."""
    spark = touched.sparkSession
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).join(F.broadcast(touched), "range", "left_semi")


def merge_lines(lines: DataFrame, folder: str, size: int = RANGE) -> None:
    """Merges one batch of order lines into the tables in ``folder``."""
    of_range = F.coalesce(F.floor(F.col("order_id") / size).cast("long"), F.lit(-1))
    batch = lines.select("item_id", "order_id", "quantity", "unit_price", of_range.alias("range")).distinct()
    # One row per million order ids.
    touched = batch.select("range").distinct().checkpoint()
    merged = _stored(touched, f"{folder}/lines", _LINES).select(F.col("item_id").alias("known"), F.col("range").alias("in"))
    new = batch.join(merged, F.col("item_id").eqNullSafe(F.col("known")) & (F.col("range") == F.col("in")), "left_anti")
    new.write.mode("append").partitionBy("range").parquet(f"{folder}/lines")
    _stored(touched, f"{folder}/lines", _LINES).groupBy("range", "order_id").agg(
        total(F.sum(line_value())).alias("amount"), F.count(F.lit(1)).alias("line_count")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("range").parquet(f"{folder}/totals")


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(order_id, amount, line_count) as of the last merge."""
    return spark.read.schema(_TOTALS).parquet(f"{folder}/totals").drop("range")


def merge_order_totals_from(spark: SparkSession, source: StreamSource, state_dir: str | None = None) -> DataFrame:
    """Merges order lines as they arrive and returns the totals."""
    state = state_folder(spark, "order-totals", state_dir)
    lines = read_stream(spark, source, ORDER_LINES)
    run_until_caught_up(lines.writeStream.foreachBatch(lambda batch, _: merge_lines(batch, state)), f"{state}/checkpoint")
    return read_totals(spark, state)


def merge_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount due and number of lines per order, merged from batches of order lines."""
    return merge_order_totals_from(spark, StreamSource.table(tables_dir, "order_lines"))


MERGE_ORDER_TOTALS_SQL = """
SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS amount,
       CAST(count(*) AS BIGINT) AS line_count
FROM (SELECT DISTINCT * FROM order_lines) l GROUP BY order_id
"""
