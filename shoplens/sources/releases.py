"""Releases quarantined orders whose recorded status changes say which row holds.

An order goes to quarantine when it was sent again with other values. If only the status
differs, the latest recorded change decides: the order returns to the warehouse's orders
with that status, provided one of its rows has it. All others stay in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_text
from shoplens.sources import warehouse as wh
from shoplens.sources.shop_tables import read_shop_table

ORDERS = "order_headers"


def latest_statuses(changes: DataFrame) -> DataFrame:
    """(order_id, order_status): the status each order entered last. Changes without a
    time or a status don't count; of several at one time, the last recorded holds."""
    return changes.where("changed_at is not null and order_status is not null").groupBy("order_id") \
        .agg(F.max_by(clean_text("order_status"), F.struct("changed_at", "change_id")).alias("order_status"))


def release_decisions(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Per order with several distinct rows: its current ``order_status``, whether it is
    ``released``, and the ``customer_id`` and ``order_date`` that its rows share."""
    rows = wh.classify_for_load(headers, "order_id").where(F.col("status") == wh.QUARANTINE)
    sent = rows.select("order_id", F.struct("customer_id", "order_date").alias("sent"),
                       clean_text("order_status").alias("sent_status"))
    now = latest_statuses(changes).withColumnRenamed("order_status", "latest")
    current = F.coalesce("latest", F.lit("pending"))
    found = sent.join(now, "order_id", "left").groupBy("order_id").agg(
        F.first(current).alias("order_status"), F.min("sent").alias("lo"), F.max("sent").alias("hi"),
        F.coalesce(F.bool_or(F.col("sent_status") == current), F.lit(False)).alias("seen"))
    return found.select("order_id", "order_status", (F.col("seen") & F.col("lo").eqNullSafe(F.col("hi"))).alias("released"),
                        "lo.customer_id", "lo.order_date")


def release_orders(spark: SparkSession, database: str, decisions: DataFrame) -> None:
    """Moves the released orders of a warehouse from quarantine to its orders, in one
    step. Orders that are out of quarantine already are passed over."""
    quarantine = spark.table(wh.quarantine_view(database, ORDERS))
    held = quarantine.where(F.col("reason") == wh.CONFLICT).select("order_id").distinct()
    out = decisions.where("released").join(held, "order_id", "left_semi").checkpoint()
    if out.isEmpty():
        return
    leaves = out.select("order_id", F.lit(wh.CONFLICT).alias("reason"))
    rows = out.select("order_id", "customer_id", "order_date", "order_status", F.lit(None).cast("string").alias("reason"),
                      F.lit(wh.LOAD).alias("status"))
    stays = quarantine.join(leaves, ["order_id", "reason"], "left_anti").withColumn("status", F.lit(wh.QUARANTINE))
    load = wh.write_load(spark, database, {ORDERS: rows.unionByName(stays)})
    wh.publish(spark, database, load, [wh.quarantine_view(database, ORDERS)], [wh.loaded_view(database, ORDERS)])


def release_quarantined_orders(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Decides on each order that was sent again with other values, and releases those
    that can be from the quarantine of a warehouse. Without one, the orders are loaded
    into a new one first. Running it again changes nothing."""
    headers = read_shop_table(spark, tables_dir, ORDERS)
    decisions = release_decisions(headers, read_shop_table(spark, tables_dir, "status_changes"))
    if database is None:
        database = wh.new_warehouse(spark)
        load = wh.write_load(spark, database, {ORDERS: wh.classify_for_load(headers, "order_id")})
        wh.publish(spark, database, load, [wh.loaded_view(database, ORDERS), wh.quarantine_view(database, ORDERS)])
    release_orders(spark, database, decisions)
    return decisions.select("order_id", "order_status", "released")


RELEASE_QUARANTINED_ORDERS_SQL = """
WITH sent AS (SELECT DISTINCT * FROM order_headers),
latest AS (
  SELECT order_id, lower(trim(order_status)) AS now FROM status_changes
  WHERE changed_at IS NOT NULL AND order_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT order_id, coalesce(any_value(now), 'pending') AS order_status,
       count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), '-')) = 1
       AND count(DISTINCT coalesce(CAST(order_date AS VARCHAR), '-')) = 1
       AND coalesce(bool_or(lower(trim(order_status)) = coalesce(now, 'pending')), false) AS released
FROM sent LEFT JOIN latest USING (order_id) GROUP BY order_id HAVING count(*) > 1
"""
