"""Published JSON snapshots for the dashboard.

A snapshot folder holds one JSON Lines dataset per name under
``dataset=<name>/`` (written by a single job, partitioned by name) and a
``_manifest`` dataset with each name's record count, so that readers can
tell an empty dataset (listed with 0) from a missing one (not listed).
Records keep every column under its own name, write nulls as ``null``,
timestamps as ``yyyy-MM-dd HH:mm:ss`` and money with two decimals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import timestamp_text
from shoplens.operators import orders as ops
from shoplens.operators.settle import SETTLED_TABLES_SQL
from shoplens.plans.common import shop
from shoplens.schemas import TABLES, TOTAL
from shoplens.session import fresh_folder
from shoplens.sources.files import path_exists

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
MANIFEST = "_manifest"

TOP_ORDERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("total_order_value", TOTAL),
    T.StructField("number_of_items", T.LongType()),
])

# Dataset names of the dashboard and the tables they publish.
DATASET_SCHEMAS: dict[str, T.StructType] = {
    "customers": TABLES["customers"],
    "products": TABLES["products"],
    "orders": TABLES["order_headers"],
    "order_items": TABLES["order_lines"],
    "payments": TABLES["payments"],
    "top_orders": TOP_ORDERS_SCHEMA,
}


class MissingDataset(KeyError):
    """The snapshot's manifest does not list the dataset."""


def _as_json(df: DataFrame) -> DataFrame:
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = timestamp_text(c)
        fields.append(c.alias(f.name))
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def write_snapshot(spark: SparkSession, datasets: dict[str, DataFrame], path: str) -> DataFrame:
    """Writes every dataset in one job and returns (dataset, row_count).

    Record counts are observed while the records are written, so no dataset
    is read twice; the counts are also written as the ``_manifest``.
    """
    names = list(datasets)
    tagged = [_as_json(df).select(F.lit(name).alias("dataset"), "value")
              for name, df in datasets.items()]
    union = reduce(DataFrame.unionByName, tagged)
    seen = Observation("snapshot_counts")
    counted = union.observe(seen, *[F.count(F.when(F.col("dataset") == n, F.lit(1))).alias(n)
                                    for n in names])
    counted.write.mode("errorifexists").partitionBy("dataset").text(path)
    counts = seen.get
    manifest = spark.createDataFrame([(n, int(counts[n])) for n in names],
                                     "dataset string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{path}/{MANIFEST}")
    return spark.read.schema("dataset string, row_count bigint").json(f"{path}/{MANIFEST}")


def export_json_snapshot(spark: SparkSession, tables_dir: str,
                         path: str | None = None) -> DataFrame:
    """Publishes the five settled tables and the top 20 orders as named JSON
    datasets and returns each dataset's record count."""
    t = shop(spark, tables_dir)
    customers, orders = t.settled_customers(), t.settled_orders()
    lines, products = t.distinct_lines(), t.distinct_products()
    top = ops.top_by(ops.order_value_summary(customers, orders, lines, t.products),
                     ops.value_order(), 20).drop("rank")
    datasets = {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": lines,
        "payments": t.distinct_payments(),
        "top_orders": top,
    }
    target = path or fresh_folder(spark, "snapshot")
    return write_snapshot(spark, datasets, target)


def read_json_snapshot(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """One published dataset with its column types restored.

    ``top_orders`` comes back in published order (value descending, nulls
    last, then order_id). A dataset listed with 0 records gives no rows; a
    name the manifest does not list raises ``MissingDataset``.
    """
    manifest_path = f"{path}/{MANIFEST}"
    if not path_exists(spark, manifest_path):
        raise MissingDataset(f"no snapshot manifest at {path}")
    listed = (spark.read.schema("dataset string, row_count bigint").json(manifest_path)
              .where(F.col("dataset") == dataset).collect())
    if not listed:
        raise MissingDataset(f"dataset {dataset!r} is not in the snapshot at {path}")
    schema = DATASET_SCHEMAS[dataset]
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType)
                      else f.dataType) for f in schema.fields])
    folder = f"{path}/dataset={dataset}"
    if listed[0].row_count == 0:
        return spark.createDataFrame([], schema)
    if not path_exists(spark, folder):
        raise MissingDataset(f"dataset {dataset!r} has {listed[0].row_count} records "
                             f"in the manifest, but {folder} is gone")
    raw = spark.read.schema(text_schema).option("mode", "FAILFAST").json(folder)
    restored = raw.select(*[
        F.to_timestamp_ntz(F.col(f.name), F.lit(TIMESTAMP_FORMAT)).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in schema.fields])
    if dataset == "top_orders":
        restored = restored.orderBy(*ops.value_order())
    return restored


def read_json_snapshot_top_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes a snapshot of ``tables_dir`` and reads its top orders back,
    as the dashboard loads them."""
    target = fresh_folder(spark, "snapshot")
    export_json_snapshot(spark, tables_dir, target)
    return read_json_snapshot(spark, target, "top_orders")


EXPORT_JSON_SNAPSHOT_SQL = SETTLED_TABLES_SQL + """
SELECT 'customers' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM settled_customers
UNION ALL SELECT 'products', count(*) FROM dist_products
UNION ALL SELECT 'orders', count(*) FROM settled_orders
UNION ALL SELECT 'order_items', count(*) FROM dist_lines
UNION ALL SELECT 'payments', count(*) FROM dist_payments
UNION ALL SELECT 'top_orders', least(20, count(*)) FROM (
  SELECT o.order_id FROM settled_customers c
  JOIN settled_orders o ON c.customer_id = o.customer_id
  JOIN dist_lines l ON o.order_id = l.order_id
  WHERE l.product_id IN (SELECT product_id FROM products)
  GROUP BY o.order_id) t
"""

# What the published top orders hold: the report's first 20 rows.
READ_JSON_SNAPSHOT_TOP_ORDERS_SQL = SETTLED_TABLES_SQL + """
SELECT c.customer_id, c.name AS customer_name, o.order_id,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS total_order_value,
       CAST(COUNT(*) AS BIGINT) AS number_of_items
FROM settled_customers c
JOIN settled_orders o ON c.customer_id = o.customer_id
JOIN dist_lines l ON o.order_id = l.order_id
WHERE l.product_id IN (SELECT product_id FROM products)
GROUP BY c.customer_id, c.name, o.order_id
ORDER BY total_order_value DESC NULLS LAST, o.order_id
LIMIT 20
"""
