"""Sketches and samples: distinct customers, order value quantiles, heavy
products and a stratified order sample.

Each estimate states its error and is built from Spark's mergeable
aggregates, so every partition reduces its rows to a small sketch before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_text, month_of
from shoplens.plans.common import shop
from shoplens.plans.sales import _orders_with_value

DISTINCT_RSD = 0.01
EXACT_BELOW = 200


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ordering customers per month, estimated with HyperLogLog++
    (1% relative standard deviation, so far inside 5%). Months whose estimate
    is small are counted exactly, so small counts are never off."""
    rows = (shop(spark, tables_dir).order_headers
            .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select(month_of("order_date").alias("month"), "customer_id"))
    est = rows.groupBy("month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("est"))
    # At most one row per calendar month: a bounded list to broadcast.
    small = F.broadcast(est.where(F.col("est") < EXACT_BELOW).select("month"))
    exact = (rows.join(small, "month", "left_semi").distinct()
             .groupBy("month").agg(F.count(F.lit(1)).alias("exact")))
    return est.join(exact, "month", "left").select(
        "month", F.coalesce("exact", "est").cast("bigint").alias("customers_est"))


QUANTILE_ACCURACY = 10_000


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value per order month.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per partition and
    returns values that occur in the data, with rank error at most n/10000.
    """
    valued = _orders_with_value(shop(spark, tables_dir)).where(
        F.col("order_date").isNotNull() & F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99],
                            QUANTILE_ACCURACY)
    per_month = valued.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per_month.select("month", "orders", F.col("q")[0].alias("p50"),
                            F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


HEAVY_SHARE = 0.01


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least 1% of all stored order lines, with their line
    counts.

    Counting per product is exact here and no dearer than a sketch: partial
    aggregation leaves at most one row per product per partition before the
    shuffle. The total line count enters as a scalar subquery.
    """
    lines = shop(spark, tables_dir).order_lines
    total_lines = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_est"))
    return counts.where(F.col("lines_est") >= F.lit(HEAVY_SHARE) * total_lines)


APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS lines_est FROM order_lines
GROUP BY product_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)
"""

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def sample_draw(key: str, seed: int) -> F.Column:
    """A uniform draw in [0, 1) fixed by the seed and the row's key, so the
    sample is the same under any partitioning or retry."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def stratified_order_sample(spark: SparkSession, tables_dir: str,
                            fraction: float = SAMPLE_FRACTION,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """About ``fraction`` of the orders of each cleaned status, each order
    kept independently; a status left empty keeps its order with the
    smallest draw, so every status is represented."""
    orders = shop(spark, tables_dir).settled_orders().select(
        "order_id", "customer_id", "order_date", "order_status",
        clean_text("order_status").alias("stratum"), sample_draw("order_id", seed).alias("draw"))
    kept = orders.where(F.col("draw") < fraction)
    per_stratum = orders.groupBy("stratum").agg(
        F.count(F.when(F.col("draw") < fraction, F.lit(1))).alias("kept"),
        F.min(F.struct("draw", "order_id")).alias("first"))
    fallback = (per_stratum.where(F.col("kept") == 0)
                .select(F.col("first.order_id").alias("order_id")))
    rescued = orders.join(fallback, "order_id", "left_semi")
    return kept.unionByName(rescued).select("order_id", "customer_id", "order_date",
                                            "order_status")
