"""The dashboard's headline figures, its display rows and its search.

Display rows keep the stored values and add the text the dashboard shows
(dollar amounts, timestamps, payment methods). Search keeps rows where one
displayed cell contains the term, case ignored; it is a row filter with no
shuffle, so it scales with the view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import (contains_ci, money_text, replace_first_underscore,
                                        timestamp_text, total, total_text)
from shoplens.operators.combine import one_row
from shoplens.operators.settle import SETTLED_TABLES_SQL
from shoplens.plans import reports
from shoplens.plans.common import shop


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct customers, products and orders, and the revenue
    received (sum of distinct payment amounts, 0.00 with none)."""
    t = shop(spark, tables_dir)
    parts = [
        t.customers.agg(F.count_distinct("customer_id").alias("total_customers")),
        t.products.agg(F.count_distinct("product_id").alias("total_products")),
        t.order_headers.agg(F.count_distinct("order_id").alias("total_orders")),
        t.distinct_payments().agg(
            F.coalesce(total(F.sum("amount")), F.lit(0).cast("decimal(38,2)"))
            .alias("total_revenue")),
    ]
    return one_row(parts)


DASHBOARD_KPIS_SQL = SETTLED_TABLES_SQL + """
SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
       (SELECT count(DISTINCT product_id) FROM products) AS total_products,
       (SELECT count(DISTINCT order_id) FROM order_headers) AS total_orders,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM dist_payments) AS total_revenue
"""


def customers_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled customer rows exactly as stored."""
    return shop(spark, tables_dir).settled_customers() \
        .select("customer_id", "name", "email", "phone", "city")


CUSTOMERS_VIEW_SQL = SETTLED_TABLES_SQL + """
SELECT customer_id, name, email, phone, city FROM settled_customers
"""


def products_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalogue rows with the price as dollar text."""
    return shop(spark, tables_dir).distinct_products().select(
        "product_id", "product_name", "category", money_text("price").alias("price_text"))


PRODUCTS_VIEW_SQL = SETTLED_TABLES_SQL + """
SELECT product_id, product_name, category, '$' || CAST(price AS VARCHAR) AS price_text
FROM dist_products
"""


def orders_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled orders with the order time as text; status as stored."""
    return shop(spark, tables_dir).settled_orders().select(
        "order_id", "customer_id", timestamp_text("order_date").alias("order_date_text"),
        "order_status")


ORDERS_VIEW_SQL = SETTLED_TABLES_SQL + """
SELECT order_id, customer_id, strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date_text,
       order_status
FROM settled_orders
"""


def order_items_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines with the unit price as dollar text."""
    return shop(spark, tables_dir).distinct_lines().select(
        "item_id", "order_id", "product_id", "quantity",
        money_text("unit_price").alias("unit_price_text"))


ORDER_ITEMS_VIEW_SQL = SETTLED_TABLES_SQL + """
SELECT item_id, order_id, product_id, quantity, '$' || CAST(unit_price AS VARCHAR) AS unit_price_text
FROM dist_lines
"""


def payments_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments: date text, method with its first underscore shown
    as a space, amount as dollar text."""
    return shop(spark, tables_dir).distinct_payments().select(
        "payment_id", "order_id", timestamp_text("payment_date").alias("payment_date_text"),
        replace_first_underscore("payment_method").alias("method_text"),
        money_text("amount").alias("amount_text"))


PAYMENTS_VIEW_SQL = SETTLED_TABLES_SQL + """
SELECT payment_id, order_id, strftime(payment_date, '%Y-%m-%d %H:%M:%S') AS payment_date_text,
       regexp_replace(payment_method, '_', ' ') AS method_text,
       '$' || CAST(amount AS VARCHAR) AS amount_text
FROM dist_payments
"""


def top_orders_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published top orders with the value as dollar text; the rank
    follows the numeric value."""
    top = reports.top_orders(spark, tables_dir)
    return top.select("rank", "customer_id", "customer_name", "order_id",
                      total_text("total_order_value").alias("value_text"),
                      "number_of_items").orderBy("rank")


TOP_ORDERS_VIEW_SQL = f"""
SELECT rank, customer_id, customer_name, order_id,
       '$' || CAST(total_order_value AS VARCHAR) AS value_text, number_of_items
FROM ({reports.TOP_ORDERS_SQL}) t ORDER BY rank
"""


def search_rows(view: DataFrame, term: str, cells: list[Column | str]) -> DataFrame:
    """Rows of ``view`` where one displayed cell contains ``term``.

    Case is ignored on both sides, the term is literal (``%`` and ``_`` are
    plain characters), a match never spans two cells, null cells never match
    and an empty term keeps every row.
    """
    if term == "":
        return view
    hit = reduce(lambda a, b: a | b,
                 [F.coalesce(contains_ci(c, term), F.lit(False)) for c in cells])
    return view.where(hit)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


SEARCH_CUSTOMERS_TERM = "example.net"
SEARCH_ORDERS_TERM = "shipped"
SEARCH_PAYMENTS_TERM = "credit card"
SEARCH_TOP_ORDERS_TERM = "$1"


def search_customers_view(spark: SparkSession, tables_dir: str,
                          term: str = SEARCH_CUSTOMERS_TERM) -> DataFrame:
    """Customer display rows whose shown text contains the term, ignoring case."""
    view = customers_view(spark, tables_dir)
    return search_rows(view, term, [_text("customer_id"), "name", "email", "phone", "city"])


def search_orders_view(spark: SparkSession, tables_dir: str,
                       term: str = SEARCH_ORDERS_TERM) -> DataFrame:
    """Order display rows whose shown text contains the term, ignoring case."""
    view = orders_view(spark, tables_dir)
    return search_rows(view, term, [_text("order_id"), _text("customer_id"),
                                    "order_date_text", "order_status"])


def search_payments_view(spark: SparkSession, tables_dir: str,
                         term: str = SEARCH_PAYMENTS_TERM) -> DataFrame:
    """Payment display rows whose shown text contains the term, ignoring case."""
    view = payments_view(spark, tables_dir)
    return search_rows(view, term, [_text("payment_id"), _text("order_id"),
                                    "payment_date_text", "method_text", "amount_text"])


def search_top_orders_view(spark: SparkSession, tables_dir: str,
                           term: str = SEARCH_TOP_ORDERS_TERM) -> DataFrame:
    """Search runs after the cut to the top orders; ranks keep their values,
    and aren't searched."""
    view = top_orders_view(spark, tables_dir)
    return search_rows(view, term, [_text("customer_id"), "customer_name",
                                    _text("order_id"), "value_text",
                                    _text("number_of_items")]).orderBy("rank")


def _search_sql(view_sql: str, term: str, cells: list[str]) -> str:
    cond = " OR ".join(f"coalesce(contains(lower({c}), lower('{term}')), false)"
                       for c in cells)
    return f"SELECT * FROM ({view_sql}) v WHERE {cond}"


SEARCH_CUSTOMERS_VIEW_SQL = _search_sql(
    CUSTOMERS_VIEW_SQL, SEARCH_CUSTOMERS_TERM,
    ["CAST(customer_id AS VARCHAR)", "name", "email", "phone", "city"])
SEARCH_ORDERS_VIEW_SQL = _search_sql(
    ORDERS_VIEW_SQL, SEARCH_ORDERS_TERM,
    ["CAST(order_id AS VARCHAR)", "CAST(customer_id AS VARCHAR)", "order_date_text",
     "order_status"])
SEARCH_PAYMENTS_VIEW_SQL = _search_sql(
    PAYMENTS_VIEW_SQL, SEARCH_PAYMENTS_TERM,
    ["CAST(payment_id AS VARCHAR)", "CAST(order_id AS VARCHAR)", "payment_date_text",
     "method_text", "amount_text"])
SEARCH_TOP_ORDERS_VIEW_SQL = _search_sql(
    TOP_ORDERS_VIEW_SQL, SEARCH_TOP_ORDERS_TERM,
    ["CAST(customer_id AS VARCHAR)", "customer_name",
     "CAST(order_id AS VARCHAR)", "value_text", "CAST(number_of_items AS VARCHAR)"]) \
    + " ORDER BY rank"
