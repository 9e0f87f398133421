"""Customer analytics: lifetime value, cohorts, recency-frequency-monetary
scores, order sequences and sessions, spend bands, cities and e-mail reuse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (clean_text, days_between, month_of, total,
                                        zero_count, zero_money)
from shoplens.operators import orders as ops
from shoplens.operators.numbering import global_positions
from shoplens.operators.sessions import gap_sessions
from shoplens.operators.settle import SETTLED_TABLES_SQL
from shoplens.plans.common import shop
from shoplens.plans.sales import ORDERS_WITH_VALUE_SQL, _orders_with_value



def _per_customer(orders: DataFrame) -> DataFrame:
    """orders, lines, value and first/last order time per customer_id."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("line_count").alias("lines"),
        total(F.sum("value")).alias("order_value"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer (with or without orders): orders, lines, total value and
    first and last order time."""
    t = shop(spark, tables_dir)
    stats = _per_customer(_orders_with_value(t))
    return t.settled_customers().select("customer_id").join(stats, "customer_id", "left") \
        .select("customer_id", F.coalesce("orders", zero_count()).alias("orders"),
                F.coalesce("lines", zero_count()).alias("lines"), "order_value",
                "first_order", "last_order")


CUSTOMER_LIFETIME_VALUE_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
SELECT c.customer_id, CAST(count(o.order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(o.line_count), 0) AS BIGINT) AS lines,
       CAST(sum(o.value) AS DECIMAL(38,2)) AS order_value,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM settled_customers c LEFT JOIN orders_with_value o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""


def top_customers_by_value(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` known customers with the highest value over lines of known
    products, with how many of their orders have such lines."""
    t = shop(spark, tables_dir)
    per_order = ops.order_totals(ops.known_product_lines(t.distinct_lines(), t.products))
    orders = t.settled_orders().select("order_id", "customer_id")
    per_customer = (per_order.join(orders, "order_id", "inner").groupBy("customer_id")
                    .agg(total(F.sum("amount")).alias("value"),
                         F.count(F.lit(1)).alias("orders")))
    named = (per_customer.where(F.col("value").isNotNull())
             .join(t.settled_customers().select("customer_id", "name"), "customer_id", "inner"))
    order = [F.col("value").desc(), F.col("customer_id").asc()]
    return ops.top_by(named, order, k).select(
        "rank", "customer_id", "name", "value", "orders").orderBy("rank")


TOP_CUSTOMERS_BY_VALUE_SQL = SETTLED_TABLES_SQL + """
, v AS (
  SELECT c.customer_id, c.name, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS value,
         CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
  FROM settled_customers c JOIN settled_orders o ON o.customer_id = c.customer_id
  JOIN dist_lines l ON l.order_id = o.order_id
  WHERE l.product_id IN (SELECT product_id FROM products)
  GROUP BY c.customer_id, c.name)
SELECT CAST(row_number() OVER (ORDER BY value DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, value, orders
FROM v WHERE value IS NOT NULL ORDER BY rank LIMIT 20
"""


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled customers whose id is on no order row at all."""
    t = shop(spark, tables_dir)
    return t.settled_customers().join(
        t.order_headers.select("customer_id"), "customer_id", "left_anti") \
        .select("customer_id", "name", "email")


CUSTOMERS_WITHOUT_ORDERS_SQL = SETTLED_TABLES_SQL + """
SELECT customer_id, name, email FROM settled_customers
WHERE customer_id NOT IN (SELECT customer_id FROM order_headers WHERE customer_id IS NOT NULL)
"""


def _customer_months(t) -> DataFrame:
    """Distinct (customer_id, month) of settled orders with a customer and a
    date, with the customer's first month."""
    dated = t.settled_orders().where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = dated.select("customer_id", month_of("order_date").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return months.join(first, "customer_id", "inner")


def new_vs_returning_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordering customers per month split into first-timers and returners."""
    cm = _customer_months(shop(spark, tables_dir))
    is_new = F.col("month") == F.col("first_month")
    return cm.groupBy("month").agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
        F.count(F.when(~is_new, F.lit(1))).alias("returning_customers"))


_CUSTOMER_MONTHS_SQL = """
, cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM settled_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cmf AS (
  SELECT cm.*, min(month) OVER (PARTITION BY customer_id) AS first_month FROM cm)
"""

NEW_VS_RETURNING_BY_MONTH_SQL = SETTLED_TABLES_SQL + _CUSTOMER_MONTHS_SQL + """
SELECT month, CAST(count(*) FILTER (WHERE month = first_month) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE month <> first_month) AS BIGINT) AS returning_customers
FROM cmf GROUP BY month
"""


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by month of first order and how many order again in each
    later month."""
    cm = _customer_months(shop(spark, tables_dir))
    since = F.months_between("month", "first_month").cast("int")
    active = cm.groupBy(F.col("first_month").alias("cohort"), since.alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))) \
        .over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_since", "active", size.alias("cohort_size"),
                         (F.col("active") / size).cast("double").alias("retention"))


COHORT_RETENTION_SQL = SETTLED_TABLES_SQL + _CUSTOMER_MONTHS_SQL + """
, a AS (
  SELECT first_month AS cohort, CAST(datediff('month', first_month, month) AS INTEGER) AS months_since,
         CAST(count(*) AS BIGINT) AS active
  FROM cmf GROUP BY 1, 2)
SELECT cohort, months_since, active,
       max(CASE WHEN months_since = 0 THEN active END) OVER (PARTITION BY cohort) AS cohort_size,
       CAST(active AS DOUBLE) / max(CASE WHEN months_since = 0 THEN active END) OVER (PARTITION BY cohort)
         AS retention
FROM a
"""


def customer_order_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's orders numbered in time, with days since the previous.

    Instead of a window per customer (which puts a big reseller account in
    one task), orders are numbered over the whole table in (customer, time,
    id) order by range partitions; a customer's number is its position minus
    the position of its first order, and the previous order is the row at
    position - 1 when it belongs to the same customer. Both lookups are
    equi-joins: the first on a table of one row per customer, the second on
    the unique position.
    """
    t = shop(spark, tables_dir)
    dated = t.settled_orders().where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
        .select("order_id", "customer_id", "order_date")
    placed = global_positions(dated, [F.col("customer_id"), F.col("order_date"),
                                      F.col("order_id")], "pos")
    first = placed.groupBy("customer_id").agg(F.min("pos").alias("first_pos"))
    previous = placed.select((F.col("pos") + 1).alias("pos"),
                             F.col("customer_id").alias("prev_customer"),
                             F.col("order_date").alias("prev_date"))
    joined = placed.join(first, "customer_id", "inner").join(previous, "pos", "left")
    gap = F.when(F.col("prev_customer") == F.col("customer_id"),
                 days_between("order_date", "prev_date"))
    return joined.select("order_id", "customer_id",
                         (F.col("pos") - F.col("first_pos") + 1).cast("int").alias("order_number"),
                         gap.alias("days_since_previous"))


CUSTOMER_ORDER_SEQUENCE_SQL = SETTLED_TABLES_SQL + """
SELECT order_id, customer_id,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       (epoch_us(order_date) - epoch_us(lag(order_date) OVER w)) / 86400000000.0 AS days_since_previous
FROM settled_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

RFM_AS_OF = dt.datetime(2026, 7, 1)


def rfm_scores(spark: SparkSession, tables_dir: str,
               as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per ordering customer.

    Each score ranks all customers (better last, ties by customer_id) and
    cuts the ranking into fifths; the ranks come from range-partitioned
    numbering, never from a single-partition window.
    """
    t = shop(spark, tables_dir)
    orders = _orders_with_value(t).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(total(F.sum("value")), zero_money()).alias("monetary"))
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    base = per_customer.select(
        "customer_id", F.floor(days_between(as_of_col, "last_order")).cast("int")
        .alias("recency_days"), "frequency", "monetary")

    def score(df: DataFrame, order: list, name: str) -> DataFrame:
        ranked = global_positions(df, order + [F.col("customer_id").asc()], "_p",
                                  total_col="_n")
        value = (F.lit(1) + F.floor(F.lit(5) * (F.col("_p") - 1) / F.col("_n"))).cast("int")
        return ranked.withColumn(name, value).drop("_p", "_n")

    scored = score(base, [F.col("recency_days").desc()], "r_score")
    scored = score(scored, [F.col("frequency").asc()], "f_score")
    scored = score(scored, [F.col("monetary").asc()], "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


RFM_SCORES_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
, c AS (
  SELECT customer_id,
         CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(order_date)))
                    / 86400000000.0) AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency,
         CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS monetary
  FROM orders_with_value WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1)
                 / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)
                 / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1)
                 / count(*) OVER ()) AS INTEGER) AS m_score
FROM c
"""


def duplicate_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) held by two or more accounts,
    with the sorted list of those account ids."""
    t = shop(spark, tables_dir)
    pairs = (t.customers.where(F.col("email").isNotNull())
             .select(clean_text("email").alias("email_key"), "customer_id").distinct())
    counted = pairs.groupBy("email_key").agg(F.count(F.lit(1)).alias("customer_count"))
    shared = counted.where(F.col("customer_count") >= 2)
    # Only ids of shared addresses are gathered into lists.
    lists = (pairs.join(shared.select("email_key"), "email_key", "left_semi")
             .groupBy("email_key").agg(F.sort_array(F.collect_list("customer_id"))
                                       .alias("customer_ids")))
    return shared.join(lists, "email_key", "inner") \
        .select("email_key", "customer_count", "customer_ids")


DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_key, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM customers WHERE email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""

SPEND_BANDS = ["none", "0-100", "100-500", "500-2000", "2000+"]


def customer_spend_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and their value per band of total order value; all five
    bands are listed."""
    t = shop(spark, tables_dir)
    per_customer = _orders_with_value(t).groupBy("customer_id").agg(
        F.sum("value").alias("value"))
    valued = t.settled_customers().select("customer_id").join(
        per_customer, "customer_id", "left") \
        .select(F.coalesce(total(F.col("value")), zero_money()).alias("value"))
    v = F.col("value")
    band = (F.when(v <= 0, "none").when(v <= 100, "0-100").when(v <= 500, "100-500")
            .when(v <= 2000, "500-2000").otherwise("2000+"))
    per_band = valued.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), total(F.sum("value")).alias("value"))
    axis = spark.createDataFrame([(b,) for b in SPEND_BANDS], "band string")
    return axis.join(per_band, "band", "left").select(
        "band", F.coalesce("customers", zero_count()).alias("customers"),
        F.coalesce("value", zero_money()).alias("value"))


CUSTOMER_SPEND_BANDS_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
, cv AS (
  SELECT c.customer_id, CAST(coalesce(sum(o.value), 0) AS DECIMAL(38,2)) AS value
  FROM settled_customers c LEFT JOIN orders_with_value o ON o.customer_id = c.customer_id
  GROUP BY c.customer_id),
b AS (
  SELECT CASE WHEN value <= 0 THEN 'none' WHEN value <= 100 THEN '0-100'
              WHEN value <= 500 THEN '100-500' WHEN value <= 2000 THEN '500-2000'
              ELSE '2000+' END AS band, value FROM cv)
SELECT bands.band, CAST(count(b.band) AS BIGINT) AS customers,
       CAST(coalesce(sum(b.value), 0) AS DECIMAL(38,2)) AS value
FROM (VALUES ('none'), ('0-100'), ('100-500'), ('500-2000'), ('2000+')) bands(band)
LEFT JOIN b ON b.band = bands.band
GROUP BY bands.band
"""


def customer_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned city: accounts, accounts that ordered, and their orders."""
    t = shop(spark, tables_dir)
    per_customer = t.settled_orders().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"))
    joined = t.settled_customers().select("customer_id", clean_text("city").alias("city")) \
        .join(per_customer, "customer_id", "left")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"), F.count("orders").alias("ordering"),
        F.coalesce(F.sum("orders"), zero_count()).alias("orders"))


CUSTOMER_CITY_SUMMARY_SQL = SETTLED_TABLES_SQL + """
, co AS (SELECT customer_id, count(*) AS orders FROM settled_orders GROUP BY customer_id)
SELECT lower(trim(c.city)) AS city, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(co.orders) AS BIGINT) AS ordering,
       CAST(coalesce(sum(co.orders), 0) AS BIGINT) AS orders
FROM settled_customers c LEFT JOIN co ON co.customer_id = c.customer_id
GROUP BY 1
"""


def customer_first_order_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers' first orders hold a line of each category.

    A customer's first order is found by an aggregate (smallest date, then
    id) rather than a window, so a big account is combined map-side.
    """
    t = shop(spark, tables_dir)
    dated = t.settled_orders().where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = dated.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id")).alias("first")) \
        .select("customer_id", F.col("first.order_id").alias("order_id"))
    products = t.distinct_products().select(
        "product_id", clean_text("category").alias("category"))
    first_lines = t.distinct_lines().select("order_id", "product_id").join(
        first, "order_id", "inner")
    return (first_lines.join(products, "product_id", "inner")
            .select("customer_id", "category").distinct()
            .groupBy("category").agg(F.count(F.lit(1)).alias("customers")))


CUSTOMER_FIRST_ORDER_CATEGORY_SQL = SETTLED_TABLES_SQL + """
, f AS (
  SELECT customer_id, arg_min(order_id, (order_date, order_id)) AS order_id
  FROM settled_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_id)
SELECT lower(trim(p.category)) AS category, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM f JOIN dist_lines l ON l.order_id = f.order_id
JOIN dist_products p ON p.product_id = l.product_id
GROUP BY 1
"""


def top_orders_per_customer(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each customer's ``k`` most valuable orders.

    The rank filter lets Spark keep only ``k`` rows per customer in each
    partition before the shuffle, so a big account sends little data.
    """
    t = shop(spark, tables_dir)
    valued = _orders_with_value(t).where(
        F.col("customer_id").isNotNull() & F.col("value").isNotNull())
    w = Window.partitionBy("customer_id").orderBy(F.col("value").desc(), "order_id")
    return (valued.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "order_id", "value"))


TOP_ORDERS_PER_CUSTOMER_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
SELECT customer_id, CAST(rank AS INTEGER) AS rank, order_id, value FROM (
  SELECT customer_id, order_id, value,
         row_number() OVER (PARTITION BY customer_id ORDER BY value DESC, order_id) AS rank
  FROM orders_with_value WHERE customer_id IS NOT NULL AND value IS NOT NULL) r
WHERE rank <= 3
"""

SESSION_GAP = "30 minutes"


def order_sessions(orders: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of (customer_id, order_id, order_date) rows: a new session
    starts when the gap to the previous order exceeds ``gap``.

    Spark merges an event that arrives exactly ``gap`` after the previous
    one into its session, so a gap of exactly ``gap`` stays in the session.
    The same expression runs on a batch or a stream.
    """
    window = F.session_window("order_date", gap)
    return (orders.groupBy("customer_id", window.alias("session"))
            .agg(F.min("order_date").alias("session_start"),
                 F.max("order_date").alias("session_end"),
                 F.count_distinct("order_id").alias("orders"))
            .select("customer_id", "session_start", "session_end", "orders"))


def first_order_times(headers: DataFrame) -> DataFrame:
    """One row per order_id with its earliest non-null order_date (and that
    row's customer); rows without customer or date are ignored."""
    usable = headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = usable.groupBy("order_id").agg(
        F.min(F.struct("order_date", "customer_id")).alias("f"))
    return first.select("order_id", F.col("f.customer_id").alias("customer_id"),
                        F.col("f.order_date").alias("order_date"))


def customer_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's orders grouped into sessions split by gaps of more
    than 30 minutes.

    The orders are cut into sessions over range partitions of (customer,
    time, order), so a customer with a large share of all orders is spread
    over many tasks (``operators.sessions``); ``order_sessions`` gives the
    same rows with ``session_window`` for streams."""
    t = shop(spark, tables_dir)
    sessions = gap_sessions(first_order_times(t.order_headers), "customer_id", "order_date",
                            "order_id", SESSION_GAP)
    return sessions.select("customer_id", "session_start", "session_end",
                           F.col("events").alias("orders"))


CUSTOMER_ORDER_SESSIONS_SQL = """
WITH o AS (
  SELECT order_id, arg_min(customer_id, (order_date, customer_id)) AS customer_id,
         min(order_date) AS order_date
  FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY order_id),
g AS (
  SELECT *, CASE WHEN lag(order_date) OVER w IS NULL
                   OR epoch_us(order_date) - epoch_us(lag(order_date) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS starts
  FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM g)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end,
       CAST(count(*) AS BIGINT) AS orders
FROM s GROUP BY customer_id, session_no
"""
