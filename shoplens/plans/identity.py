"""Customer identity: accounts linked by a shared e-mail address or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import clean_text
from shoplens.operators.components import connected_components
from shoplens.plans.common import shop


def email_key(c: str = "email") -> F.Column:
    """Trimmed, lower-cased address; empty links nothing."""
    key = clean_text(c)
    return F.when(key != "", key)


def phone_key(c: str = "phone") -> F.Column:
    """The last ten digits of the number; no digits links nothing."""
    digits = F.regexp_replace(F.col(c), "[^0-9]", "")
    return F.when(digits != "", F.right(digits, F.lit(10)))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with the smallest account id of its cluster (accounts
    linked directly or through others by e-mail or phone) and the cluster's
    size."""
    rows = shop(spark, tables_dir).customers
    edges = rows.select(F.col("customer_id").alias("id"),
                        F.concat(F.lit("e:"), email_key()).alias("key")).unionByName(
        rows.select(F.col("customer_id").alias("id"),
                    F.concat(F.lit("p:"), phone_key()).alias("key"))) \
        .where(F.col("key").isNotNull())
    nodes = rows.select(F.col("customer_id").alias("id"))
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"),
        "cluster_size")


CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE k AS (
  SELECT customer_id, 'e:' || nullif(lower(trim(email)), '') AS key FROM customers
  UNION SELECT customer_id, 'p:' || right(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''), 10)
  FROM customers),
link AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM k a JOIN k b ON a.key = b.key WHERE a.key IS NOT NULL AND a.customer_id <> b.customer_id),
reach(src, dst) AS (
  SELECT DISTINCT customer_id, customer_id FROM customers
  UNION SELECT r.src, l.b FROM reach r JOIN link l ON r.dst = l.a),
cl AS (SELECT src AS customer_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cl
"""
