"""Revenue received and payment behaviour, from the payments table.

Revenue here is money received (payment amounts, refunds negative), not the
value of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (clean_text, day_of, days_between, method_key,
                                        month_of, total, zero_money)
from shoplens.operators import orders as ops
from shoplens.operators.running import running_totals
from shoplens.operators.settle import SETTLED_TABLES_SQL
from shoplens.plans.common import shop



def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, payments and distinct orders paid per payment month."""
    pays = shop(spark, tables_dir).distinct_payments()
    per_order = pays.groupBy(month_of("payment_date").alias("month"), "order_id").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"))
    return per_order.groupBy("month").agg(
        total(F.sum("revenue")).alias("revenue"), F.sum("payments").alias("payment_count"),
        F.count(F.lit(1)).alias("orders_paid"))


REVENUE_BY_MONTH_SQL = SETTLED_TABLES_SQL + """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_paid
FROM dist_payments GROUP BY 1
"""


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per cleaned city of the paying order's customer; unknown
    orders, customers or cities fall in the null city."""
    t = shop(spark, tables_dir)
    per_order = t.distinct_payments().groupBy("order_id").agg(
        F.sum("amount").alias("revenue"))
    orders = t.settled_orders().select("order_id", "customer_id")
    customers = t.settled_customers().select(
        F.col("customer_id").alias("known_id"), "customer_id",
        clean_text("city").alias("city"))
    keyed = (per_order.join(orders, "order_id", "left")
             .join(customers, "customer_id", "left"))
    return keyed.groupBy("city").agg(total(F.sum("revenue")).alias("revenue"),
                                     F.count_distinct("known_id").alias("customers"))


REVENUE_BY_CITY_SQL = SETTLED_TABLES_SQL + """
SELECT lower(trim(c.city)) AS city, CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers
FROM dist_payments p LEFT JOIN settled_orders o ON p.order_id = o.order_id
LEFT JOIN settled_customers c ON o.customer_id = c.customer_id
GROUP BY 1
"""


def revenue_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, payments and revenue share per merged payment method."""
    pays = shop(spark, tables_dir).distinct_payments()
    per_method = pays.groupBy(method_key().alias("method")).agg(
        total(F.sum("amount")).alias("revenue"), F.count(F.lit(1)).alias("payment_count"))
    # One row per method: the grand total is a window over a handful of rows.
    grand = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return per_method.select("method", "revenue", "payment_count",
                             (F.col("revenue").cast("double") / F.nullif(grand.cast("double"), F.lit(0.0)))
                             .alias("share"))


REVENUE_BY_PAYMENT_METHOD_SQL = SETTLED_TABLES_SQL + """
, m AS (SELECT replace(lower(trim(payment_method)), ' ', '_') AS method,
               CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS payment_count
        FROM dist_payments GROUP BY 1)
SELECT method, revenue, payment_count,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS share
FROM m
"""


def payment_method_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merged method's share of the month's payments."""
    pays = shop(spark, tables_dir).distinct_payments()
    cells = pays.groupBy(month_of("payment_date").alias("month"),
                         method_key().alias("method")).agg(
        F.count(F.lit(1)).alias("payments"), total(F.sum("amount")).alias("amount"))
    month_payments = F.sum("payments").over(Window.partitionBy("month"))
    return cells.select("month", "method", "payments", "amount",
                        (F.col("payments") / month_payments).cast("double").alias("share"))


PAYMENT_METHOD_BY_MONTH_SQL = SETTLED_TABLES_SQL + """
, m AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
               replace(lower(trim(payment_method)), ' ', '_') AS method,
               CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
        FROM dist_payments GROUP BY 1, 2)
SELECT month, method, payments, amount,
       CAST(payments AS DOUBLE) / sum(payments) OVER (PARTITION BY month) AS share
FROM m
"""


def running_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and its running total since the first payment day.

    The running sum is a window over one row per calendar day, so its single
    partition is bounded by the length of the calendar, not by the data.
    """
    pays = shop(spark, tables_dir).distinct_payments()
    daily = pays.groupBy(day_of("payment_date").alias("pay_day")).agg(
        F.coalesce(total(F.sum("amount")), zero_money()).alias("day_revenue"))
    upto = Window.orderBy("pay_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("pay_day", "day_revenue",
                        total(F.sum("day_revenue").over(upto)).alias("cumulative_revenue"))


RUNNING_REVENUE_BY_DAY_SQL = SETTLED_TABLES_SQL + """
, d AS (SELECT CAST(payment_date AS DATE) AS pay_day,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS day_revenue
        FROM dist_payments GROUP BY 1)
SELECT pay_day, day_revenue,
       CAST(sum(day_revenue) OVER (ORDER BY pay_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS cumulative_revenue
FROM d
"""


def refund_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds with what had been paid on their order up to the refund.

    For orders with a refund, positive amounts are summed per order and
    payment time (same-time payments count together), then run up in time
    over range partitions (``operators.running``), so an order with a great
    many payments is spread over many tasks. Each refund looks up the
    running total at its own time with an equi-join; no payment is paired
    with another.
    """
    pays = shop(spark, tables_dir).distinct_payments()
    # Only orders with a refund need their running total.
    refunded = pays.where(F.col("amount") < 0).select("order_id").distinct()
    timed = pays.where(F.col("order_id").isNotNull() & F.col("payment_date").isNotNull()) \
        .join(refunded, "order_id", "left_semi")
    per_time = timed.groupBy("order_id", "payment_date").agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero_money())
        .alias("paid_then"))
    paid = running_totals(per_time, "order_id", "payment_date", "paid_then", "paid_upto")
    refunds = pays.where(F.col("amount") < 0).join(paid, ["order_id", "payment_date"], "left")
    paid_before = F.coalesce(total(F.col("paid_upto")), zero_money())
    return refunds.select("payment_id", "order_id", F.col("amount").alias("refund"),
                          paid_before.alias("paid_before"),
                          (F.abs("amount") > paid_before).alias("exceeds"))


REFUND_REPORT_SQL = SETTLED_TABLES_SQL + """
SELECT r.payment_id, r.order_id, r.amount AS refund,
       CAST(coalesce((SELECT sum(p.amount) FROM dist_payments p
                      WHERE p.order_id = r.order_id AND p.amount > 0
                        AND p.payment_date <= r.payment_date), 0) AS DECIMAL(38,2)) AS paid_before,
       abs(r.amount) > coalesce((SELECT sum(p.amount) FROM dist_payments p
                      WHERE p.order_id = r.order_id AND p.amount > 0
                        AND p.payment_date <= r.payment_date), 0) AS exceeds
FROM dist_payments r WHERE r.amount < 0
"""


def _payments_with_order_date(t) -> DataFrame:
    orders = t.settled_orders().where(F.col("order_date").isNotNull()) \
        .select("order_id", "order_date")
    return t.distinct_payments().join(orders, "order_id", "inner")


def late_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments more than seven days after their order ('late') or before it
    ('early')."""
    t = shop(spark, tables_dir)
    lagged = _payments_with_order_date(t).select(
        "payment_id", "order_id", days_between("payment_date", "order_date").alias("lag_days"))
    reason = F.when(F.col("lag_days") > 7, "late").when(F.col("lag_days") < 0, "early")
    return lagged.select("payment_id", "order_id", "lag_days", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


LATE_PAYMENTS_SQL = SETTLED_TABLES_SQL + """
SELECT * FROM (
  SELECT p.payment_id, p.order_id,
         (epoch_us(p.payment_date) - epoch_us(o.order_date)) / 86400000000.0 AS lag_days,
         CASE WHEN (epoch_us(p.payment_date) - epoch_us(o.order_date)) / 86400000000.0 > 7 THEN 'late'
              WHEN (epoch_us(p.payment_date) - epoch_us(o.order_date)) / 86400000000.0 < 0 THEN 'early'
         END AS reason
  FROM dist_payments p JOIN settled_orders o ON p.order_id = o.order_id
  WHERE o.order_date IS NOT NULL) x
WHERE reason IS NOT NULL
"""


def payment_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive payments per whole number of days after their order."""
    t = shop(spark, tables_dir)
    paid = _payments_with_order_date(t).where(F.col("amount") > 0)
    delay = F.floor(days_between("payment_date", "order_date")).cast("int")
    return paid.groupBy(delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("payments"), total(F.sum("amount")).alias("amount"))


PAYMENT_DELAY_DISTRIBUTION_SQL = SETTLED_TABLES_SQL + """
SELECT CAST(floor((epoch_us(p.payment_date) - epoch_us(o.order_date)) / 86400000000.0) AS INTEGER)
         AS delay_days,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.amount) AS DECIMAL(38,2)) AS amount
FROM dist_payments p JOIN settled_orders o ON p.order_id = o.order_id
WHERE o.order_date IS NOT NULL AND p.amount > 0
GROUP BY 1
"""


def cancelled_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled orders still holding money (payments net of refunds)."""
    t = shop(spark, tables_dir)
    cancelled = t.settled_orders().where(clean_text("order_status") == "cancelled") \
        .select("order_id", "customer_id")
    per_order = t.distinct_payments().groupBy("order_id").agg(
        total(F.sum("amount")).alias("net_paid"), F.count(F.lit(1)).alias("payments"))
    return (cancelled.join(per_order, "order_id", "inner")
            .where(F.col("net_paid") != 0)
            .select("order_id", "customer_id", "net_paid", "payments"))


CANCELLED_ORDER_PAYMENTS_SQL = SETTLED_TABLES_SQL + """
SELECT o.order_id, o.customer_id, CAST(sum(p.amount) AS DECIMAL(38,2)) AS net_paid,
       CAST(count(*) AS BIGINT) AS payments
FROM settled_orders o JOIN dist_payments p ON p.order_id = o.order_id
WHERE lower(trim(o.order_status)) = 'cancelled'
GROUP BY o.order_id, o.customer_id
HAVING sum(p.amount) <> 0
"""


def orders_without_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with no payment row, their cleaned status and line value due."""
    t = shop(spark, tables_dir)
    unpaid = t.settled_orders().join(t.payments.select("order_id"), "order_id", "left_anti")
    totals = ops.order_totals(t.distinct_lines())
    return unpaid.join(totals, "order_id", "left").select(
        "order_id", "customer_id", clean_text("order_status").alias("status"),
        F.col("amount").alias("due"))


ORDERS_WITHOUT_PAYMENT_SQL = SETTLED_TABLES_SQL + """
SELECT o.order_id, o.customer_id, lower(trim(o.order_status)) AS status,
       CAST((SELECT sum(quantity * unit_price) FROM dist_lines l WHERE l.order_id = o.order_id)
            AS DECIMAL(38,2)) AS due
FROM settled_orders o
WHERE o.order_id NOT IN (SELECT order_id FROM payments)
"""
