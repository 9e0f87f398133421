"""The sales table answers to SQL under one name, before and after it is built anew."""

from shoplens.plans.mart import SALES_MART_SQL, sales_mart
from tests.sqlcheck import assert_same


def test_building_again_moves_the_name(spark, edge_dir, odd_dir):
    first = sales_mart(spark, edge_dir, "sales").count()
    for _ in range(2):
        sales_mart(spark, odd_dir, "sales")
        assert assert_same(spark.sql("SELECT * FROM sales"), odd_dir, SALES_MART_SQL) != first
    spark.sql("DROP VIEW sales")
