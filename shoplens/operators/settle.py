"""Settling raw rows: collapse identical repeats, set aside conflicting keys.

Raw exports repeat rows and re-send some keys with other values. Most reports
count an identical repeat once and leave out every key whose rows disagree,
because nothing says which version is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that one task compares when repeats are collapsed.
ROWS_PER_TASK = 500_000


def distinct_rows(df: DataFrame, *by: str) -> DataFrame:
    """Identical repeats once, for a stored table.

    Nearly all rows of a table differ, so a task holds about as many rows in
    memory as it reads. The rows are therefore dealt to a number of tasks that
    follows the table's row count, which Parquet keeps in its footers. They are
    dealt by all columns or, if given, by the columns ``by``: aggregations on
    those need no further shuffle, but rows equal in them meet in one task.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    return df.repartition(tasks, *(by or df.columns)).distinct()


def _row_range(df: DataFrame, key: str) -> DataFrame:
    """Per key, the smallest and the largest row (as structs of the other
    columns, ``_lo`` and ``_hi``); they are equal exactly when every row of the
    key is the same."""
    row = F.struct(*[F.col(c) for c in df.columns if c != key])
    return df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))


def settled(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of keys that have exactly one distinct row.

    One shuffle on ``key``, of the smallest and the largest row per key.
    Partial aggregation runs before the shuffle, so heavily repeated keys never
    pile up in one task. The result is hash-partitioned by ``key``, which later
    joins and aggregations on that key reuse.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.distinct()
    return (_row_range(df, key).where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(key, *[F.col("_lo")[c].alias(c) for c in others]))


def conflicting(df: DataFrame, key: str) -> DataFrame:
    """The other distinct rows: those of keys that have two or more."""
    keys = (_row_range(df, key).where(~F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(F.col(key).alias("_key")))
    return df.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi").distinct()


# DuckDB text of the same settling, as a WITH-list prefix for SQL checks:
# dist_<table> holds identical repeats once, settled_<table> also leaves out
# keys whose rows differ.
SETTLED_TABLES_SQL = """
WITH
dist_customers AS (SELECT DISTINCT * FROM customers),
settled_customers AS (
  SELECT * FROM dist_customers WHERE customer_id IN (
    SELECT customer_id FROM dist_customers GROUP BY customer_id HAVING count(*) = 1)),
dist_products AS (SELECT DISTINCT * FROM products),
settled_products AS (
  SELECT * FROM dist_products WHERE product_id IN (
    SELECT product_id FROM dist_products GROUP BY product_id HAVING count(*) = 1)),
dist_orders AS (SELECT DISTINCT * FROM order_headers),
settled_orders AS (
  SELECT * FROM dist_orders WHERE order_id IN (
    SELECT order_id FROM dist_orders GROUP BY order_id HAVING count(*) = 1)),
dist_lines AS (SELECT DISTINCT * FROM order_lines),
dist_payments AS (SELECT DISTINCT * FROM payments)
"""
