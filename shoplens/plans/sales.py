"""Sales reports: products, categories, order statuses, calendars and value
distributions.

Line values are aggregated as early as the question allows (per product, per
order) so that the joins that follow carry one row per product or order, not
one per line; the best-selling product, on a large share of all lines, is
then collapsed by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (clean_text, day_of, line_value, month_of, total,
                                        zero_money)
from shoplens.operators import orders as ops
from shoplens.operators.settle import SETTLED_TABLES_SQL
from shoplens.plans.common import shop
from shoplens.schemas import CATEGORIES, ORDER_STATUSES



def _per_product(lines: DataFrame) -> DataFrame:
    """units, lines, orders and sales value per product_id.

    Two aggregation levels: (product, order) then product, so distinct orders
    are counted without a distinct aggregate and every level combines map-side.
    """
    per_pair = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"),
        F.sum(line_value()).alias("value"))
    return per_pair.groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"), total(F.sum("value")).alias("sales_value"))


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue product: units, lines, orders and sales value (never-sold
    products show zeros and a null value)."""
    t = shop(spark, tables_dir)
    ids = t.products.select("product_id").distinct()
    stats = _per_product(t.distinct_lines("product_id", "order_id"))
    return ids.join(stats, "product_id", "left").select(
        "product_id", F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"), "sales_value")


PRODUCT_SALES_SUMMARY_SQL = SETTLED_TABLES_SQL + """
SELECT p.product_id, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(count(l.item_id) AS BIGINT) AS lines,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS sales_value
FROM (SELECT DISTINCT product_id FROM products) p
LEFT JOIN dist_lines l ON l.product_id = p.product_id
GROUP BY p.product_id
"""


def top_products_by_units(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` catalogue products with the most units sold."""
    t = shop(spark, tables_dir)
    units = t.distinct_lines().groupBy("product_id").agg(F.sum("quantity").alias("units"))
    catalogue = t.distinct_products().select("product_id", "product_name")
    ranked = catalogue.join(units, "product_id", "left").select(
        "product_id", "product_name",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
    order = [F.col("units").desc(), F.col("product_id").asc()]
    return ops.top_by(ranked, order, k).select(
        "rank", "product_id", "product_name", "units").orderBy("rank")


TOP_PRODUCTS_BY_UNITS_SQL = SETTLED_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, units
FROM (SELECT p.product_id, p.product_name, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
      FROM dist_products p LEFT JOIN dist_lines l ON l.product_id = p.product_id
      GROUP BY p.product_id, p.product_name) s
ORDER BY rank LIMIT 10
"""


def products_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products on no order line at all."""
    t = shop(spark, tables_dir)
    return t.distinct_products().join(t.order_lines.select("product_id"), "product_id",
                                      "left_anti") \
        .select("product_id", "product_name", "category", "price")


PRODUCTS_NEVER_SOLD_SQL = SETTLED_TABLES_SQL + """
SELECT product_id, product_name, category, price FROM dist_products
WHERE product_id NOT IN (SELECT product_id FROM order_lines)
"""


def top_products_per_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by value within each category.

    The rank filter lets Spark keep only the top ``k`` per category in each
    partition before the shuffle, so a large category never lands whole in
    one task.
    """
    t = shop(spark, tables_dir)
    value = t.distinct_lines().groupBy("product_id").agg(
        total(F.sum(line_value())).alias("sales_value"))
    products = t.distinct_products().select(
        "product_id", clean_text("category").alias("category"))
    valued = products.join(value, "product_id", "inner").where(F.col("sales_value").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("sales_value").desc(), "product_id")
    return (valued.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "sales_value"))


TOP_PRODUCTS_PER_CATEGORY_SQL = SETTLED_TABLES_SQL + """
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, sales_value FROM (
  SELECT lower(trim(p.category)) AS category, p.product_id, v.sales_value,
         row_number() OVER (PARTITION BY lower(trim(p.category))
                            ORDER BY v.sales_value DESC, p.product_id) AS rank
  FROM dist_products p JOIN (
    SELECT product_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS sales_value
    FROM dist_lines GROUP BY product_id) v ON v.product_id = p.product_id
  WHERE v.sales_value IS NOT NULL) r
WHERE rank <= 3
"""


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value, units and lines per cleaned category, from order lines."""
    t = shop(spark, tables_dir)
    per_product = t.distinct_lines().groupBy("product_id").agg(
        F.sum(line_value()).alias("value"), F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"))
    products = t.distinct_products().select(
        "product_id", clean_text("category").alias("category"))
    return (per_product.join(products, "product_id", "inner").groupBy("category")
            .agg(total(F.sum("value")).alias("sales_value"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("lines").alias("line_count")))


REVENUE_BY_CATEGORY_SQL = SETTLED_TABLES_SQL + """
SELECT lower(trim(p.category)) AS category,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS sales_value,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS line_count
FROM dist_lines l JOIN dist_products p ON l.product_id = p.product_id
GROUP BY 1
"""


def _order_category_values(t) -> DataFrame:
    """Value of each (order, cleaned category) over lines of known products."""
    per_pair = t.distinct_lines().groupBy("order_id", "product_id").agg(
        F.sum(line_value()).alias("value"))
    products = t.distinct_products().select(
        "product_id", clean_text("category").alias("category"))
    return (per_pair.join(products, "product_id", "inner")
            .groupBy("order_id", "category").agg(F.sum("value").alias("value")))


def category_city_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value by cleaned customer city, one column per category and
    ``other`` for null or unlisted categories."""
    t = shop(spark, tables_dir)
    values = _order_category_values(t)
    orders = t.settled_orders().select("order_id", "customer_id")
    customers = t.settled_customers().select("customer_id", clean_text("city").alias("city"))
    keyed = (values.join(orders, "order_id", "inner")
             .join(customers, "customer_id", "inner"))
    listed = [c.lower() for c in CATEGORIES]
    bucket = F.when(F.col("category").isin(listed), F.col("category")).otherwise(F.lit("other"))
    cells = [F.coalesce(total(F.sum(F.when(bucket == c, F.col("value")))), zero_money()).alias(c)
             for c in listed + ["other"]]
    return keyed.groupBy("city").agg(*cells)


CATEGORY_CITY_PIVOT_SQL = SETTLED_TABLES_SQL + """
, v AS (
  SELECT lower(trim(c.city)) AS city,
         CASE WHEN lower(trim(p.category)) IN ('electronics','home','clothing','sports','toys',
                                              'books','beauty','grocery')
              THEN lower(trim(p.category)) ELSE 'other' END AS cat,
         l.quantity * l.unit_price AS value
  FROM dist_lines l JOIN settled_orders o ON l.order_id = o.order_id
  JOIN settled_customers c ON o.customer_id = c.customer_id
  JOIN dist_products p ON l.product_id = p.product_id)
SELECT city,
  CAST(coalesce(sum(CASE WHEN cat = 'electronics' THEN value END), 0) AS DECIMAL(38,2)) AS electronics,
  CAST(coalesce(sum(CASE WHEN cat = 'home' THEN value END), 0) AS DECIMAL(38,2)) AS home,
  CAST(coalesce(sum(CASE WHEN cat = 'clothing' THEN value END), 0) AS DECIMAL(38,2)) AS clothing,
  CAST(coalesce(sum(CASE WHEN cat = 'sports' THEN value END), 0) AS DECIMAL(38,2)) AS sports,
  CAST(coalesce(sum(CASE WHEN cat = 'toys' THEN value END), 0) AS DECIMAL(38,2)) AS toys,
  CAST(coalesce(sum(CASE WHEN cat = 'books' THEN value END), 0) AS DECIMAL(38,2)) AS books,
  CAST(coalesce(sum(CASE WHEN cat = 'beauty' THEN value END), 0) AS DECIMAL(38,2)) AS beauty,
  CAST(coalesce(sum(CASE WHEN cat = 'grocery' THEN value END), 0) AS DECIMAL(38,2)) AS grocery,
  CAST(coalesce(sum(CASE WHEN cat = 'other' THEN value END), 0) AS DECIMAL(38,2)) AS other
FROM v GROUP BY city
"""


def category_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of the month's sales value (by order month)."""
    t = shop(spark, tables_dir)
    values = _order_category_values(t)
    orders = (t.settled_orders().where(F.col("order_date").isNotNull())
              .select("order_id", month_of("order_date").alias("month")))
    per_cell = (values.join(orders, "order_id", "inner").groupBy("month", "category")
                .agg(total(F.sum("value")).alias("sales_value")))
    month_total = F.sum("sales_value").over(Window.partitionBy("month"))
    share = F.when((month_total.isNull()) | (month_total == 0), F.lit(None)) \
        .otherwise(F.col("sales_value").cast("double") / month_total.cast("double"))
    return per_cell.select("month", "category", "sales_value", share.alias("share"))


CATEGORY_SHARE_BY_MONTH_SQL = SETTLED_TABLES_SQL + """
, c AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
         lower(trim(p.category)) AS category,
         CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS sales_value
  FROM dist_lines l JOIN settled_orders o ON l.order_id = o.order_id
  JOIN dist_products p ON l.product_id = p.product_id
  WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, category, sales_value,
       CASE WHEN sum(sales_value) OVER (PARTITION BY month) IS NULL
              OR sum(sales_value) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(sales_value AS DOUBLE) / CAST(sum(sales_value) OVER (PARTITION BY month) AS DOUBLE)
       END AS share
FROM c
"""


def unit_price_stats_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest and mean charged price per product beside its list
    price, over lines with a price."""
    t = shop(spark, tables_dir)
    priced = t.distinct_lines().where(F.col("unit_price").isNotNull())
    stats = priced.groupBy("product_id").agg(
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
        (F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("mean_price"),
        F.count(F.lit(1)).alias("lines"))
    catalogue = t.distinct_products().select("product_id", F.col("price").alias("list_price"))
    return catalogue.join(stats, "product_id", "inner").select(
        "product_id", "list_price", "min_price", "max_price", "mean_price", "lines")


UNIT_PRICE_STATS_BY_PRODUCT_SQL = SETTLED_TABLES_SQL + """
SELECT p.product_id, p.price AS list_price, min(l.unit_price) AS min_price,
       max(l.unit_price) AS max_price,
       CAST(sum(l.unit_price) AS DOUBLE) / count(*) AS mean_price,
       CAST(count(*) AS BIGINT) AS lines
FROM dist_products p JOIN dist_lines l ON l.product_id = p.product_id
WHERE l.unit_price IS NOT NULL
GROUP BY p.product_id, p.price
"""


def _orders_with_value(t) -> DataFrame:
    """Settled orders with ``value`` (null without lines or terms) and
    ``line_count`` (0 without lines)."""
    totals = ops.order_totals(t.distinct_lines())
    return (t.settled_orders().join(totals, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "order_status",
                    F.col("amount").alias("value"),
                    F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count")))


ORDERS_WITH_VALUE_SQL = """
, orders_with_value AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.order_status,
         CAST(t.amount AS DECIMAL(38,2)) AS value, coalesce(t.line_count, 0) AS line_count
  FROM settled_orders o LEFT JOIN (
    SELECT order_id, sum(quantity * unit_price) AS amount, count(*) AS line_count
    FROM dist_lines GROUP BY order_id) t ON t.order_id = o.order_id)
"""


def _fill_axis(spark: SparkSession, name: str, lo: int, hi: int) -> DataFrame:
    """The integers lo..hi as an int column (a fixed calendar axis)."""
    return spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(name))


def weekday_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and their value per day of week (1 = Monday), all seven days."""
    t = shop(spark, tables_dir)
    orders = _orders_with_value(t).where(F.col("order_date").isNotNull())
    per_day = orders.groupBy((F.weekday("order_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("orders"), total(F.sum("value")).alias("value"))
    return (_fill_axis(spark, "weekday", 1, 7).join(per_day, "weekday", "left")
            .select("weekday", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
                    F.coalesce("value", zero_money()).alias("value")))


WEEKDAY_REVENUE_PROFILE_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
SELECT d.weekday, CAST(count(o.order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(o.value), 0) AS DECIMAL(38,2)) AS value
FROM (SELECT CAST(range AS INTEGER) AS weekday FROM range(1, 8)) d
LEFT JOIN orders_with_value o ON isodow(o.order_date) = d.weekday
GROUP BY d.weekday
"""


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per hour of the day 0..23 and their share of all dated orders."""
    t = shop(spark, tables_dir)
    dated = t.settled_orders().where(F.col("order_date").isNotNull())
    per_hour = dated.groupBy(F.hour("order_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"))
    filled = _fill_axis(spark, "hour", 0, 23).join(per_hour, "hour", "left") \
        .select("hour", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"))
    all_orders = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    share = F.when(all_orders == 0, F.lit(0.0)).otherwise(F.col("orders") / all_orders)
    return filled.select("hour", "orders", share.cast("double").alias("share"))


HOURLY_ORDER_PROFILE_SQL = SETTLED_TABLES_SQL + """
, h AS (
  SELECT d.hour, CAST(count(o.order_id) AS BIGINT) AS orders
  FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24)) d
  LEFT JOIN settled_orders o ON hour(o.order_date) = d.hour
  GROUP BY d.hour)
SELECT hour, orders,
       CASE WHEN sum(orders) OVER () = 0 THEN 0.0
            ELSE CAST(orders AS DOUBLE) / sum(orders) OVER () END AS share
FROM h
"""


def daily_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and distinct ordering customers per calendar day."""
    t = shop(spark, tables_dir)
    dated = t.settled_orders().where(F.col("order_date").isNotNull())
    return dated.groupBy(day_of("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"))


DAILY_ORDER_COUNTS_SQL = SETTLED_TABLES_SQL + """
SELECT CAST(order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM settled_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def order_status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per month, one column per listed status and ``other``."""
    t = shop(spark, tables_dir)
    dated = t.settled_orders().where(F.col("order_date").isNotNull())
    status = clean_text("order_status")
    bucket = F.when(status.isin(ORDER_STATUSES), status).otherwise(F.lit("other"))
    cells = [F.count(F.when(bucket == s, F.lit(1))).alias(s) for s in ORDER_STATUSES + ["other"]]
    return dated.groupBy(month_of("order_date").alias("month")).agg(*cells)


ORDER_STATUS_BY_MONTH_SQL = SETTLED_TABLES_SQL + """
, s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
               CASE WHEN lower(trim(order_status)) IN ('pending','processing','shipped',
                                                       'delivered','cancelled')
                    THEN lower(trim(order_status)) ELSE 'other' END AS st
        FROM settled_orders WHERE order_date IS NOT NULL)
SELECT month,
  CAST(count(*) FILTER (WHERE st = 'pending') AS BIGINT) AS pending,
  CAST(count(*) FILTER (WHERE st = 'processing') AS BIGINT) AS processing,
  CAST(count(*) FILTER (WHERE st = 'shipped') AS BIGINT) AS shipped,
  CAST(count(*) FILTER (WHERE st = 'delivered') AS BIGINT) AS delivered,
  CAST(count(*) FILTER (WHERE st = 'cancelled') AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE st = 'other') AS BIGINT) AS other
FROM s GROUP BY month
"""


def order_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, their line value and orders without lines per cleaned status."""
    t = shop(spark, tables_dir)
    orders = _orders_with_value(t)
    return orders.groupBy(clean_text("order_status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), total(F.sum("value")).alias("line_value"),
        F.count(F.when(F.col("line_count") == 0, F.lit(1))).alias("orders_without_lines"))


ORDER_STATUS_BREAKDOWN_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
SELECT lower(trim(order_status)) AS status, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(value) AS DECIMAL(38,2)) AS line_value,
       CAST(count(*) FILTER (WHERE line_count = 0) AS BIGINT) AS orders_without_lines
FROM orders_with_value GROUP BY 1
"""


def average_order_value_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value of valued, dated orders per order month."""
    t = shop(spark, tables_dir)
    valued = _orders_with_value(t).where(
        F.col("order_date").isNotNull() & F.col("value").isNotNull())
    return valued.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("value").cast("double") / F.count(F.lit(1))).alias("avg_order_value"))


AVERAGE_ORDER_VALUE_BY_MONTH_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_order_value
FROM orders_with_value WHERE order_date IS NOT NULL AND value IS NOT NULL GROUP BY 1
"""


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have each number of lines (0 for none)."""
    t = shop(spark, tables_dir)
    per_size = _orders_with_value(t).groupBy("line_count").agg(
        F.count(F.lit(1)).alias("orders"))
    all_orders = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return per_size.select("line_count", "orders",
                           (F.col("orders") / all_orders).cast("double").alias("share"))


BASKET_SIZE_DISTRIBUTION_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
SELECT CAST(line_count AS BIGINT) AS line_count, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM orders_with_value GROUP BY line_count
"""


def order_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per value bucket of 50; every value of 1000 or more in one bucket."""
    t = shop(spark, tables_dir)
    valued = _orders_with_value(t).where(F.col("value").isNotNull())
    low = F.when(F.col("value") >= 1000, F.lit(1000)) \
        .otherwise(F.floor(F.col("value") / 50) * 50)
    return valued.groupBy(low.cast("decimal(38,2)").alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("orders"))


ORDER_VALUE_HISTOGRAM_SQL = SETTLED_TABLES_SQL + ORDERS_WITH_VALUE_SQL + """
SELECT CAST(CASE WHEN value >= 1000 THEN 1000 ELSE floor(value / 50) * 50 END AS DECIMAL(38,2))
         AS bucket_low,
       CAST(count(*) AS BIGINT) AS orders
FROM orders_with_value WHERE value IS NOT NULL GROUP BY 1
"""


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value by order month and category, with month subtotals
    (level 1) and a grand total (level 2)."""
    t = shop(spark, tables_dir)
    values = _order_category_values(t)
    orders = t.settled_orders().select("order_id", month_of("order_date").alias("month"))
    keyed = values.join(orders, "order_id", "inner")
    rolled = keyed.rollup("month", "category").agg(
        total(F.sum("value")).alias("sales_value"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "month", "category", "sales_value")


REVENUE_ROLLUP_SQL = SETTLED_TABLES_SQL + """
, v AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
         lower(trim(p.category)) AS category, l.quantity * l.unit_price AS value
  FROM dist_lines l JOIN settled_orders o ON l.order_id = o.order_id
  JOIN dist_products p ON l.product_id = p.product_id)
SELECT 0 AS level, month, category, CAST(sum(value) AS DECIMAL(38,2)) AS sales_value
FROM v GROUP BY month, category
UNION ALL
SELECT 1, month, NULL, CAST(sum(value) AS DECIMAL(38,2)) FROM v GROUP BY month
UNION ALL
SELECT 2, NULL, NULL, CAST(sum(value) AS DECIMAL(38,2)) FROM v
"""


def repeat_purchase_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought by the same customer in two or more different orders."""
    t = shop(spark, tables_dir)
    orders = t.settled_orders().where(F.col("customer_id").isNotNull()) \
        .select("order_id", "customer_id")
    bought = (t.distinct_lines().select("order_id", "product_id").distinct()
              .join(orders, "order_id", "inner"))
    per_buyer = bought.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"))
    per_product = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("orders") >= 2, F.lit(1))).alias("repeat_customers"))
    return (per_product.where(F.col("repeat_customers") >= 1)
            .select("product_id", "buyers", "repeat_customers",
                    (F.col("repeat_customers") / F.col("buyers")).cast("double")
                    .alias("repeat_rate")))


REPEAT_PURCHASE_PRODUCTS_SQL = SETTLED_TABLES_SQL + """
, pc AS (
  SELECT l.product_id, o.customer_id, count(DISTINCT l.order_id) AS orders
  FROM dist_lines l JOIN settled_orders o ON l.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM pc GROUP BY product_id HAVING count(*) FILTER (WHERE orders >= 2) >= 1
"""
