"""The order value report, the published top orders and the line-level joins
they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import orders as ops
from shoplens.operators.settle import SETTLED_TABLES_SQL
from shoplens.plans.common import shop

TOP_ORDERS_K = 20


def order_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and line count of every order with a known customer, most
    valuable first (nulls last, ties by order_id)."""
    t = shop(spark, tables_dir)
    summary = ops.order_value_summary(t.settled_customers(), t.settled_orders(),
                                      t.distinct_lines(), t.products)
    return summary.orderBy(*ops.value_order())


# The value of each order comes from its lines alone; header and customer only name it.
ORDER_VALUE_REPORT_SQL = SETTLED_TABLES_SQL + """
, worth AS (
  SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_order_value,
         count(*) AS number_of_items
  FROM dist_lines WHERE EXISTS (FROM products WHERE products.product_id = dist_lines.product_id)
  GROUP BY order_id)
SELECT customer_id, name AS customer_name, order_id, total_order_value, number_of_items
FROM worth NATURAL JOIN settled_orders INNER JOIN settled_customers USING (customer_id)
ORDER BY total_order_value DESC NULLS LAST, order_id
"""


def top_orders(spark: SparkSession, tables_dir: str, k: int = TOP_ORDERS_K) -> DataFrame:
    """The ``k`` most valuable orders of the report, ranked 1..k."""
    t = shop(spark, tables_dir)
    summary = ops.order_value_summary(t.settled_customers(), t.settled_orders(),
                                      t.distinct_lines(), t.products)
    ranked = ops.top_by(summary, ops.value_order(), k)
    return ranked.select("rank", "customer_id", "customer_name", "order_id",
                         "total_order_value", "number_of_items").orderBy("rank")


TOP_ORDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_order_value DESC NULLS LAST, order_id) AS INTEGER) AS rank,
       customer_id, customer_name, order_id, total_order_value, number_of_items
FROM ({ORDER_VALUE_REPORT_SQL}) r
ORDER BY rank
LIMIT {TOP_ORDERS_K}
"""


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line with quantity x its own unit price."""
    return ops.with_line_total(shop(spark, tables_dir).distinct_lines())


LINE_TOTALS_SQL = SETTLED_TABLES_SQL + """
SELECT item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_total
FROM dist_lines
"""


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amount due per order_id found on lines, with no join."""
    return ops.order_totals(shop(spark, tables_dir).distinct_lines())


ORDER_TOTALS_SQL = SETTLED_TABLES_SQL + """
SELECT order_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS amount,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM dist_lines GROUP BY order_id
"""


def customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled orders with their settled customer; unknown customers drop."""
    t = shop(spark, tables_dir)
    return ops.customer_orders(t.settled_customers(), t.settled_orders())


CUSTOMER_ORDERS_SQL = SETTLED_TABLES_SQL + """
SELECT o.order_id, o.customer_id, c.name, c.city, o.order_date, o.order_status
FROM settled_orders o JOIN settled_customers c ON o.customer_id = c.customer_id
"""


def order_lines_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines with their settled order header."""
    t = shop(spark, tables_dir)
    return ops.order_lines_joined(t.settled_orders(), t.distinct_lines())


ORDER_LINES_JOINED_SQL = SETTLED_TABLES_SQL + """
SELECT l.item_id, l.order_id, o.customer_id, o.order_date, o.order_status,
       l.product_id, l.quantity, l.unit_price
FROM dist_lines l JOIN settled_orders o ON l.order_id = o.order_id
"""


def lines_with_known_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines whose product is in the catalogue."""
    t = shop(spark, tables_dir)
    return ops.known_product_lines(t.distinct_lines(), t.products)


LINES_WITH_KNOWN_PRODUCT_SQL = SETTLED_TABLES_SQL + """
SELECT * FROM dist_lines WHERE product_id IN (SELECT product_id FROM products)
"""

PRICE_FACTOR = 1.10


def price_lines_at_factor(spark: SparkSession, tables_dir: str,
                          factor: float = PRICE_FACTOR) -> DataFrame:
    """Each distinct line of a known product priced at catalogue x factor."""
    t = shop(spark, tables_dir)
    return ops.price_lines(t.distinct_lines(), t.products, factor)


PRICE_LINES_AT_FACTOR_SQL = SETTLED_TABLES_SQL + """
SELECT l.item_id, l.product_id, p.price AS catalogue_price,
       CAST(round(p.price * CAST(1.10 AS DECIMAL(10,4)), 2) AS DECIMAL(18,2)) AS priced_unit
FROM dist_lines l JOIN (SELECT DISTINCT product_id, price FROM products) p
  ON l.product_id = p.product_id
"""
