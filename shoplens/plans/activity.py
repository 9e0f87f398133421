"""Customers active in the 28 days up to each day, from stored daily summaries.

A day's summary is a sketch of its ordering customers. Sketches of any days can be
combined, and a customer in several of them counts once. So each batch of new orders only
adds the summaries of its own days, and no earlier order is read again. Late orders add a
second summary of their day, and adding a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import day_of
from shoplens.plans.common import shop
from shoplens.session import fresh_folder

DAYS = 28
#: Logarithm of a sketch's size: 16 KB at most, with a standard error of 0.8 %. Small
#: numbers of customers are counted exactly.
SKETCH_LOG = 14


def add_daily_customers(headers: DataFrame, folder: str) -> None:
    """Adds the summaries of a batch of orders to those in ``folder``. Orders without a
    customer or a date are left out."""
    headers.where("customer_id is not null and order_date is not null") \
        .groupBy(day_of("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", SKETCH_LOG).alias("customers")) \
        .write.mode("append").parquet(folder)


def active_customers(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """(day, customers_est): distinct customers of each calendar day and the ``days - 1``
    before it, from the first to the last summary."""
    last = summaries.select(F.max("day")).scalar()
    until = F.least(F.date_add("day", days - 1), last)
    return summaries.select(F.explode(F.sequence("day", until)).alias("day"), "customers") \
        .groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_est"))


def active_customers_28_days(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Estimated number of distinct customers who ordered in the 28 days up to each day."""
    target = folder or fresh_folder(spark, "daily-customers")
    add_daily_customers(shop(spark, tables_dir).order_headers, target)
    found = active_customers(spark.read.parquet(target))
    # Days after a gap longer than the span have no summary at all.
    days = found.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return days.join(found, "day", "left").na.fill(0, ["customers_est"])
