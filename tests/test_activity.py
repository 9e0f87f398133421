"""Distinct customers of 28 days against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans.activity import active_customers, active_customers_28_days, add_daily_customers
from shoplens.schemas import ORDER_HEADERS


def exact(rows):
    seen = [(r.order_date.date(), r.customer_id) for r in rows if r.order_date and r.customer_id is not None]
    days, at = {}, min(d for d, _ in seen)
    while at <= max(d for d, _ in seen):
        days[at] = len({c for d, c in seen if 0 <= (at - d).days < 28})
        at += dt.timedelta(days=1)
    return days


def test_within_five_percent(spark, sf_small, sf_medium, odd_dir):
    for folder in (sf_small, sf_medium, odd_dir):
        want = exact(spark.read.parquet(f"{folder}/order_headers.parquet").select("customer_id", "order_date").distinct().collect())
        got = {r.day: r.customers_est for r in active_customers_28_days(spark, folder).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[d] - n) <= (0.05 * n if n >= 100 else 0) for d, n in want.items())


def test_batches_add_up_and_repeats_change_nothing(spark, tmp_path, sf_small):
    headers = spark.read.parquet(f"{sf_small}/order_headers.parquet")
    cut = F.col("order_date") < "2026-01-10"
    folders = [str(tmp_path / name) for name in ("once", "batches")]
    add_daily_customers(headers, folders[0])
    for batch in (headers.where(cut), headers.where(~cut), headers.where(cut)):
        add_daily_customers(batch, folders[1])
    whole, parts = (sorted(active_customers(spark.read.parquet(f)).collect()) for f in folders)
    assert whole == parts


def test_long_gap(spark, tmp_path):
    # Made-up orders three months apart.
    rows = [(1, 7, dt.datetime(2025, 1, 1), None), (2, 8, dt.datetime(2025, 4, 1), None)]
    spark.createDataFrame(rows, ORDER_HEADERS).write.parquet(f"{tmp_path}/order_headers.parquet")
    got = [r.customers_est for r in active_customers_28_days(spark, str(tmp_path)).orderBy("day").collect()]
    assert got == [1] * 28 + [0] * 62 + [1]
