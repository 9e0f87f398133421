"""Order lines, order totals and the order value report.

The report answers: what is each order worth, and how many lines does it
have? Lines are aggregated per order *before* any join (valid because line
keys are unique once settled), so the joins with order headers and customers
see one row per order instead of one per line, and the products table is only
an existence check (a semi join), never a widening join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import line_value, total
from shoplens.schemas import MONEY


def with_line_total(lines: DataFrame) -> DataFrame:
    """Adds ``line_total`` = quantity x the line's own unit price."""
    return lines.withColumn("line_total", total(line_value()))


def known_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is in the catalogue; adds no product column.

    A left semi join: repeated catalogue rows can never multiply a line, and
    only the product key column of the catalogue is read.
    """
    return lines.join(products.select("product_id"), "product_id", "left_semi") \
        .select(*lines.columns)


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order_id: ``amount`` (sum of line values, nulls skipped, null if no
    term) and ``line_count``. Partial sums run before the shuffle, so a bulk
    order costs one row per input partition."""
    return (lines.groupBy("order_id")
            .agg(total(F.sum(line_value())).alias("amount"),
                 F.count(F.lit(1)).alias("line_count")))


def customer_orders(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders with the customer who placed them (inner join on customer_id)."""
    return (headers.join(customers, "customer_id", "inner")
            .select("order_id", "customer_id", "name", "city", "order_date",
                    "order_status"))


def order_lines_joined(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with their order header (inner join on order_id)."""
    return (lines.join(headers, "order_id", "inner")
            .select("item_id", "order_id", "customer_id", "order_date",
                    "order_status", "product_id", "quantity", "unit_price"))


def order_value_summary(customers: DataFrame, headers: DataFrame,
                        lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with a known customer and at least one line of a
    known product: customer_id, customer_name, order_id, total_order_value,
    number_of_items. Customers, headers and lines must already be settled;
    the catalogue is only probed for product keys, so it may hold repeats."""
    per_order = order_totals(known_product_lines(lines, products))
    return (per_order
            .join(headers.select("order_id", "customer_id"), "order_id", "inner")
            .join(customers.select("customer_id", F.col("name").alias("customer_name")),
                  "customer_id", "inner")
            .select("customer_id", "customer_name", "order_id",
                    F.col("amount").alias("total_order_value"),
                    F.col("line_count").alias("number_of_items")))


def value_order() -> list:
    """Most valuable first, nulls last, ties by order_id."""
    return [F.col("total_order_value").desc_nulls_last(), F.col("order_id").asc()]


def top_by(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    The limit is planned as a per-partition top-k and a merge of k rows per
    partition (no global sort); the rank is numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def price_lines(lines: DataFrame, products: DataFrame, factor: float) -> DataFrame:
    """Each line with the catalogue price scaled by ``factor`` and rounded
    half up to cents. The catalogue is reduced to one row per product first,
    so repeated catalogue rows never multiply a line."""
    catalogue = products.select("product_id", "price").distinct()
    scaled = F.round(F.col("price") * F.lit(factor).cast("decimal(10,4)"), 2)
    return (lines.select("item_id", "product_id")
            .join(catalogue, "product_id", "inner")
            .select("item_id", "product_id",
                    F.col("price").alias("catalogue_price"),
                    scaled.cast(MONEY).alias("priced_unit")))
