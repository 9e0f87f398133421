"""The demand forecast on weeks that it hasn't seen, and on made-up sales."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans.common import shop
from shoplens.plans.demand import forecast_demand, product_demand_forecast, weekly_units
from shoplens.schemas import ORDER_HEADERS, ORDER_LINES


def test_beats_the_last_four_weeks(spark, sf_medium):
    t = shop(spark, sf_medium)
    last = t.order_headers.agg(F.max("order_date")).first()[0]
    lines = t.distinct_lines().cache()
    wrong = {"model": 0.0, "repeat": 0.0, "inside": 0, "all": 0}
    for back in (28, 56, 84):
        end = last - dt.timedelta(days=back)
        known = t.order_headers.where(F.col("order_date") <= end)
        after = t.order_headers.where((F.col("order_date") > end) & (F.col("order_date") <= end + dt.timedelta(days=28)))
        sums = [weekly_units(h, lines).where("age < 4").groupBy("product_id").agg(F.sum("units").alias(name))
                for h, name in ((after, "sold"), (known, "repeat"))]
        rows = forecast_demand(t.products, known, lines).join(sums[0], "product_id", "left") \
            .join(sums[1], "product_id", "left").na.fill(0).collect()
        wrong["model"] += sum(abs(r.units_forecast - r.sold) for r in rows)
        wrong["repeat"] += sum(abs(r.repeat - r.sold) for r in rows)
        wrong["inside"] += sum(r.lower_80 <= r.sold <= r.upper_80 for r in rows)
        wrong["all"] += len(rows)
    assert wrong["model"] < 0.8 * wrong["repeat"], wrong
    assert 0.7 < wrong["inside"] / wrong["all"] < 0.95, wrong


def test_steady_bulk_and_unsold_products(spark):
    # Made-up sales over 20 weeks: 7 a week, the same with one bulk order, and none.
    day = dt.datetime(2025, 8, 1, 12)
    headers = [(k, 1, day + dt.timedelta(days=7 * k), None) for k in range(20)]
    lines = [(10 * k + p, k, p, 500 if (k, p) == (9, 2) else 7, None) for k in range(20) for p in (1, 2)]
    products = spark.createDataFrame([(1,), (2,), (3,), (3,)], "product_id long")
    rows = {r.product_id: r for r in forecast_demand(
        products, spark.createDataFrame(headers, ORDER_HEADERS), spark.createDataFrame(lines, ORDER_LINES)).collect()}
    assert abs(rows[1].units_forecast - 28) < 1e-6 and abs(rows[1].upper_80 - 28) < 1e-3
    assert 28 < rows[2].units_forecast < 34
    assert rows[3].units_forecast == rows[3].upper_80 == 0
    assert forecast_demand(products, spark.createDataFrame([], ORDER_HEADERS),
                           spark.createDataFrame([], ORDER_LINES)).count() == 3


def test_every_catalogue_product_has_one_forecast(spark, odd_dir):
    rows = product_demand_forecast(spark, odd_dir).collect()
    assert len({r.product_id for r in rows}) == len(rows) \
        == spark.read.parquet(f"{odd_dir}/products.parquet").select("product_id").distinct().count()
