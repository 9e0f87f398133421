"""Refunds against sales and payments, and what customers owe at each month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import line_value, month_of, total, zero_money
from shoplens.operators import orders as ops
from shoplens.plans.common import shop
from shoplens.plans.fulfilment import placed_orders


def refund_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded value as a share of sales per catalogue product; null without sales."""
    t = shop(spark, tables_dir)
    lines = t.distinct_lines()
    sales = lines.groupBy("product_id").agg(total(F.sum(line_value())).alias("sales_value"))
    per_item = t.refund_lines.distinct().groupBy("item_id").agg(F.sum("amount").alias("amount"))
    refunded = per_item.join(lines.select("item_id", "product_id"), "item_id") \
        .groupBy("product_id").agg(total(F.sum("amount")).alias("refunded"))
    rate = F.col("refunded_value").cast("double") / F.col("sales_value").cast("double")
    return (t.products.select("product_id").distinct()
            .join(sales, "product_id", "left").join(refunded, "product_id", "left")
            .select("product_id", "sales_value",
                    F.coalesce("refunded", zero_money()).alias("refunded_value"))
            .withColumn("refund_rate", F.when(F.col("sales_value") > 0, rate)))


REFUND_RATE_BY_PRODUCT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines), back AS (SELECT DISTINCT * FROM refund_lines),
sales AS (SELECT product_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS v FROM lines GROUP BY 1),
refunded AS (SELECT product_id, sum(amount) AS v FROM back JOIN lines USING (item_id) GROUP BY 1)
SELECT p.product_id, s.v AS sales_value, CAST(coalesce(r.v, 0) AS DECIMAL(38,2)) AS refunded_value,
       CASE WHEN s.v > 0 THEN CAST(coalesce(r.v, 0) AS DOUBLE) / CAST(s.v AS DOUBLE) END AS refund_rate
FROM (SELECT DISTINCT product_id FROM products) p
LEFT JOIN sales s USING (product_id) LEFT JOIN refunded r USING (product_id)
"""


def refund_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(payment_id, issue): what is wrong with each refund, a negative payment.

    A refund should name a known payment of its own order, refunds of a payment
    should not exceed it, and a refund's lines should be lines of its order that
    add up to it. ``not_a_refund`` marks ids with refund rows but no such payment.
    """
    t = shop(spark, tables_dir)
    pays = t.distinct_payments().select("payment_id", "order_id", "amount")
    named, back = t.refunds.distinct(), t.refund_lines.distinct()
    refunds = pays.where("amount < 0").join(named, "payment_id", "left")
    reversed_pays = pays.select(F.col("payment_id").alias("reversed_payment_id"),
                                F.col("order_id").alias("reversed_order"),
                                F.coalesce("amount", F.lit(0)).alias("reversed_amount"))
    given_back = refunds.groupBy("reversed_payment_id").agg(F.sum(-F.col("amount")).alias("given_back"))
    lines = back.join(t.distinct_lines().select("item_id", F.col("order_id").alias("line_order")),
                      "item_id", "left") \
        .join(refunds.select("payment_id", "order_id"), "payment_id") \
        .groupBy("payment_id").agg(
            F.sum("amount").alias("lines_amount"),
            F.max(~F.col("line_order").eqNullSafe(F.col("order_id"))).alias("foreign_line"))
    found = {
        "no_reversed_payment": F.col("reversed_payment_id").isNull(),
        "unknown_payment": F.col("reversed_payment_id").isNotNull() & F.col("reversed_order").isNull(),
        "other_order": F.col("reversed_order") != F.col("order_id"),
        "over_refunded": F.col("given_back") > F.col("reversed_amount"),
        "lines_differ": F.coalesce("lines_amount", F.lit(0)) != -F.col("amount"),
        "foreign_line": F.col("foreign_line"),
    }
    issues = (refunds.join(reversed_pays, "reversed_payment_id", "left")
              .join(given_back, "reversed_payment_id", "left").join(lines, "payment_id", "left")
              .select("payment_id", F.explode(F.array(*[F.when(c, F.lit(n)) for n, c in found.items()]))
                      .alias("issue")).where("issue is not null"))
    others = named.select("payment_id").union(back.select("payment_id")).distinct() \
        .join(refunds.select("payment_id"), "payment_id", "left_anti")
    return issues.unionByName(others.withColumn("issue", F.lit("not_a_refund")))


REFUND_RECONCILIATION_SQL = """
WITH pays AS (SELECT DISTINCT * FROM payments), back AS (SELECT DISTINCT * FROM refund_lines),
lines AS (SELECT DISTINCT * FROM order_lines), named AS (SELECT DISTINCT * FROM refunds),
r AS (SELECT p.payment_id, p.order_id, p.amount, n.reversed_payment_id AS rev
      FROM pays p LEFT JOIN named n USING (payment_id) WHERE p.amount < 0)
SELECT payment_id, 'no_reversed_payment' AS issue FROM r WHERE rev IS NULL
UNION ALL SELECT payment_id, 'unknown_payment' FROM r
WHERE rev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pays p WHERE p.payment_id = rev)
UNION ALL SELECT r.payment_id, 'other_order' FROM r JOIN pays p ON p.payment_id = rev
WHERE p.order_id <> r.order_id
UNION ALL SELECT r.payment_id, 'over_refunded' FROM r JOIN pays p ON p.payment_id = rev
WHERE (SELECT -sum(o.amount) FROM r o WHERE o.rev = r.rev) > coalesce(p.amount, 0)
UNION ALL SELECT payment_id, 'lines_differ' FROM r
WHERE coalesce((SELECT sum(b.amount) FROM back b WHERE b.payment_id = r.payment_id), 0) <> -r.amount
UNION ALL SELECT payment_id, 'foreign_line' FROM r WHERE EXISTS (
  SELECT 1 FROM back b LEFT JOIN lines l ON l.item_id = b.item_id AND l.order_id = r.order_id
  WHERE b.payment_id = r.payment_id AND l.item_id IS NULL)
UNION ALL SELECT payment_id, 'not_a_refund' FROM (
  SELECT payment_id FROM named UNION SELECT payment_id FROM back) x
WHERE payment_id NOT IN (SELECT payment_id FROM r)
"""


def month_end_receivables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers owe at the start and end of each month: orders billed in the
    month they were placed, less payments received, plus refunds. Orders without a
    date are left out with their lines and payments."""
    t = shop(spark, tables_dir)
    placed = placed_orders(t.order_headers)
    zero = zero_money()
    billed = placed.join(ops.order_totals(t.distinct_lines()), "order_id", "left").select(
        month_of("placed_at").alias("month"), F.coalesce("amount", zero).alias("billed"),
        zero.alias("received"), zero.alias("refunded"))
    amount = F.coalesce(total(F.col("amount")), zero)
    paid = t.distinct_payments().join(placed, "order_id", "left_semi").select(
        month_of("payment_date").alias("month"), zero.alias("billed"),
        F.greatest(amount, zero).alias("received"), F.greatest(-amount, zero).alias("refunded"))
    sums = ["billed", "received", "refunded"]
    monthly = billed.unionByName(paid).groupBy("month").agg(*[total(F.sum(c)).alias(c) for c in sums])
    calendar = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")) \
        .select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month"))
    # One row per calendar month, so the running total fits one task at any size.
    change = F.col("billed") - F.col("received") + F.col("refunded")
    closed = calendar.join(monthly, "month", "left") \
        .select("month", *[F.coalesce(c, zero).alias(c) for c in sums]) \
        .withColumn("closing", total(F.sum(change).over(Window.orderBy("month"))))
    return closed.select("month", total(F.col("closing") - change).alias("opening"), *sums, "closing")


MONTH_END_RECEIVABLES_SQL = """
WITH placed AS (SELECT order_id, min(order_date) AS placed_at FROM order_headers
                WHERE order_date IS NOT NULL GROUP BY 1),
moves AS (
  SELECT date_trunc('month', placed_at) AS m, 0 AS billed, 0 AS received, 0 AS refunded FROM placed
  UNION ALL SELECT date_trunc('month', placed_at), quantity * unit_price, 0, 0
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN placed USING (order_id)
  UNION ALL SELECT date_trunc('month', payment_date), 0, CASE WHEN amount > 0 THEN amount END,
                   CASE WHEN amount < 0 THEN -amount END
  FROM (SELECT DISTINCT * FROM payments) p JOIN placed USING (order_id)),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM moves),
sums AS (SELECT m, coalesce(sum(billed), 0) AS b, coalesce(sum(received), 0) AS r,
                coalesce(sum(refunded), 0) AS f FROM months LEFT JOIN moves USING (m) GROUP BY 1)
SELECT CAST(m AS DATE) AS month,
       CAST(sum(b - r + f) OVER (ORDER BY m) - (b - r + f) AS DECIMAL(38,2)) AS opening,
       CAST(b AS DECIMAL(38,2)) AS billed, CAST(r AS DECIMAL(38,2)) AS received,
       CAST(f AS DECIMAL(38,2)) AS refunded,
       CAST(sum(b - r + f) OVER (ORDER BY m) AS DECIMAL(38,2)) AS closing
FROM sums
"""
