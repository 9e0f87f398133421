"""Settled views of the raw tables, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.settle import distinct_rows, settled
from shoplens.sources.shop_tables import ShopTables


class Shop(ShopTables):
    """Raw tables plus their settled forms.

    ``settled_*`` keeps identical repeats once and leaves out keys whose rows
    differ; ``distinct_*`` only collapses identical repeats (the tables whose
    repeats of a key are promised to be copies).
    """

    def settled_customers(self) -> DataFrame:
        return settled(self.customers, "customer_id")

    def settled_orders(self) -> DataFrame:
        return settled(self.order_headers, "order_id")

    def distinct_products(self) -> DataFrame:
        return distinct_rows(self.products)

    def distinct_lines(self, *by: str) -> DataFrame:
        return distinct_rows(self.order_lines, *by)

    def distinct_payments(self) -> DataFrame:
        return distinct_rows(self.payments)


def shop(spark: SparkSession, tables_dir: str) -> Shop:
    return Shop(spark, tables_dir)
