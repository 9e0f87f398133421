"""Market-basket analytics: products bought together and one-to-one rules.

Baskets are the distinct products of each order. Products below the support
threshold cannot be in a frequent pair, so they are removed before pairs are
formed; each basket then contributes pairs only among its frequent products,
and pair counts are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.settle import SETTLED_TABLES_SQL
from shoplens.plans.common import shop


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of order lines."""
    return lines.select("order_id", "product_id").distinct()


def pair_counts(items: DataFrame, min_item_baskets) -> DataFrame:
    """Baskets holding both products, per pair product_a < product_b, over
    products held by at least ``min_item_baskets`` baskets (a number or a
    scalar column)."""
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = item_counts.where(F.col("baskets") >= min_item_baskets).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    left = kept.select("order_id", F.col("product_id").alias("product_a"))
    right = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "order_id", "inner").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


MIN_PAIR_ORDERS = 3


def product_pair_cooccurrence(spark: SparkSession, tables_dir: str,
                              min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Pairs of products in at least ``min_orders`` common orders, with the
    share of all orders that hold both."""
    t = shop(spark, tables_dir)
    n_orders = t.order_lines.select(F.count_distinct("order_id")).scalar()
    # Without nulls, which are in no pair, counts and pairs read the same shuffled items.
    items = basket_items(t.distinct_lines("order_id", "product_id")) \
        .where("order_id is not null and product_id is not null")
    counts = pair_counts(items, min_orders).where(F.col("orders") >= min_orders)
    return counts.select("product_a", "product_b", "orders",
                         (F.col("orders") / n_orders).cast("double").alias("support"))


PRODUCT_PAIR_COOCCURRENCE_SQL = SETTLED_TABLES_SQL + """
, b AS (SELECT DISTINCT order_id, product_id FROM dist_lines)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders,
       count(*) / (SELECT count(DISTINCT order_id) FROM b) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.1


def basket_association_rules(spark: SparkSession, tables_dir: str,
                             min_support: float = MIN_SUPPORT,
                             min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules "bought a, then also b" with support, confidence and lift."""
    items = basket_items(shop(spark, tables_dir).distinct_lines())
    n = items.select(F.count_distinct("order_id")).scalar()
    min_baskets = F.lit(min_support) * n
    pairs = pair_counts(items, min_baskets).where(F.col("orders") >= min_baskets)
    both_ways = pairs.select(F.col("product_a").alias("antecedent"),
                             F.col("product_b").alias("consequent"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("antecedent"),
                     F.col("product_a").alias("consequent"), "orders"))
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    ante = item_counts.select(F.col("product_id").alias("antecedent"),
                              F.col("baskets").alias("ante_baskets"))
    cons = item_counts.select(F.col("product_id").alias("consequent"),
                              F.col("baskets").alias("cons_baskets"))
    rules = both_ways.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("orders") / F.col("ante_baskets")
    return (rules.select("antecedent", "consequent",
                         (F.col("orders") / n).cast("double").alias("support"),
                         confidence.cast("double").alias("confidence"),
                         (confidence / (F.col("cons_baskets") / n)).cast("double").alias("lift"))
            .where(F.col("confidence") >= min_confidence))


BASKET_ASSOCIATION_RULES_SQL = SETTLED_TABLES_SQL + """
, b AS (SELECT DISTINCT order_id, product_id FROM dist_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS both_n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY 1, 2)
SELECT p.a AS antecedent, p.b AS consequent, p.both_n / n.n AS support,
       p.both_n / ca.k AS confidence, (p.both_n / ca.k) / (cb.k / n.n) AS lift
FROM p, n, c ca, c cb
WHERE ca.product_id = p.a AND cb.product_id = p.b
  AND p.both_n / n.n >= 0.001 AND p.both_n / ca.k >= 0.1
"""
