"""Orders leave quarantine only when their status changes settle them."""

from shoplens.schemas import FOLLOW_UP_TABLES, TABLES
from shoplens.sources import warehouse as wh
from shoplens.sources.releases import release_quarantined_orders
from tests.fixtures import ts

# Made-up orders, sent twice with different values except for the first.
HEADERS = [(1, 7, ts(1), "pending"), (1, 7, ts(1), "pending"),
           (2, 7, ts(1), "pending"), (2, 7, ts(1), " Shipped"),         # shipped last: released
           (3, 7, ts(1), "pending"), (3, 8, ts(1), "shipped"),          # two customers
           (4, None, None, "pending"), (4, None, None, "cancelled"),    # no change: pending
           (5, 7, ts(1), "shipped"), (5, 7, ts(1), "cancelled"),        # delivered, which no row says
           (6, 7, ts(1), None), (6, 7, ts(1), "delivered")]             # a tie, settled by the change's id
CHANGES = [(1, 2, "processing", ts(2)), (2, 2, "SHIPPED ", ts(3)), (3, 2, "delivered", None), (4, 3, "shipped", ts(3)),
           (5, 4, None, ts(4)), (6, 5, "delivered", ts(5)), (8, 6, "delivered", ts(5)), (7, 6, "shipped", ts(5))]


def test_releases_and_reruns(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame(HEADERS, TABLES["order_headers"]).coalesce(1).write.parquet(f"{folder}/order_headers.parquet")
    spark.createDataFrame(CHANGES, FOLLOW_UP_TABLES["status_changes"]).coalesce(1).write.parquet(f"{folder}/status_changes.parquet")
    target = wh.new_warehouse(spark)
    load = wh.write_load(spark, target, {"order_headers": wh.classify_for_load(
        spark.createDataFrame(HEADERS, TABLES["order_headers"]), "order_id")})
    wh.publish(spark, target, load, [f"{target}.orders", f"{target}.orders_quarantine"])
    for _ in range(2):
        got = sorted(tuple(r) for r in release_quarantined_orders(spark, folder, target).collect())
        assert got == [(2, "shipped", True), (3, "shipped", False), (4, "pending", True), (5, "delivered", False),
                       (6, "delivered", True)]
        orders = sorted(map(tuple, spark.table(f"{target}.orders").collect()))
        assert orders == [(1, 7, ts(1), "pending"), (2, 7, ts(1), "shipped"), (4, None, None, "pending"),
                          (6, 7, ts(1), "delivered")]
        assert sorted(r.order_id for r in spark.table(f"{target}.orders_quarantine").collect()) == [3, 3, 5, 5]
    assert len(spark.table(f"{target}.published").first().orders) == 2
