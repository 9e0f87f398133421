"""The sales table for reports and BI tools: every order line with the attributes of its
order, product and customer.

An attribute comes from all raw rows of its key: it is the one value that they hold, or
null if they hold none or several. So each key has one row before it is joined, and no
line is lost or counted twice, whatever the raw tables repeat.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_text, line_value, total
from shoplens.plans.common import shop
from shoplens.session import fresh_folder


def agreed_values(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """One row per key with the value of each column that all its rows agree on; nulls
    have no say."""
    found = rows.groupBy(key).agg(*[f(v).alias(f"{name}_{end}") for name, v in values.items()
                                    for end, f in (("lo", F.min), ("hi", F.max))])
    return found.select(key, *[F.when(F.col(f"{name}_lo") == F.col(f"{name}_hi"), F.col(f"{name}_lo")).alias(name)
                               for name in values])


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the sales table. Orders, products and customers are joined in this
    order, so the lines, the largest table, are shuffled by order first."""
    t = shop(spark, tables_dir)
    orders = agreed_values(t.order_headers, "order_id", customer_id=F.col("customer_id"), order_date=F.col("order_date"),
                           order_status=clean_text("order_status"))
    cities = agreed_values(t.customers, "customer_id", city=clean_text("city"))
    categories = agreed_values(t.products, "product_id", category=clean_text("category"))
    named = orders.join(cities, "customer_id", "left")
    return t.distinct_lines().join(named, "order_id", "left").join(categories, "product_id", "left").select(
        "item_id", "order_id", "product_id", "customer_id", "order_date", "order_status", "category", "city",
        "quantity", total(line_value()).alias("line_total"))


def sales_mart(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Builds the sales table and returns it. Under the name ``table`` it answers to SQL;
    the name moves to the new rows when all are written, and building again gives the same."""
    folder = fresh_folder(spark, "sales-mart")
    sales_lines(spark, tables_dir).write.parquet(folder)
    name = table or f"sales_mart_{uuid.uuid4().hex[:12]}"
    rows = f"SELECT * FROM parquet.`{folder}`"
    spark.sql(f"ALTER VIEW {name} AS {rows}" if spark.catalog.tableExists(name) else f"CREATE VIEW {name} AS {rows}")
    return spark.table(name)


SALES_MART_SQL = """
WITH o AS (SELECT order_id, CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id,
             CASE WHEN count(DISTINCT order_date) = 1 THEN min(order_date) END AS order_date,
             CASE WHEN count(DISTINCT lower(trim(order_status))) = 1 THEN min(lower(trim(order_status))) END AS order_status
           FROM order_headers GROUP BY 1),
p AS (SELECT product_id, CASE WHEN count(DISTINCT lower(trim(category))) = 1 THEN min(lower(trim(category))) END AS category
      FROM products GROUP BY 1),
c AS (SELECT customer_id, CASE WHEN count(DISTINCT lower(trim(city))) = 1 THEN min(lower(trim(city))) END AS city
      FROM customers GROUP BY 1)
SELECT item_id, order_id, product_id, customer_id, order_date, order_status, category, city, quantity,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_total
FROM (SELECT DISTINCT * FROM order_lines) LEFT JOIN o USING (order_id) LEFT JOIN p USING (product_id)
LEFT JOIN c USING (customer_id)
"""
