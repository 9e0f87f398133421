"""Running totals per key over range partitions.

``sum(v) OVER (PARTITION BY key ORDER BY t)`` sorts all rows of a key in one
task. Here rows are range-partitioned on (key, t), which cuts a large key
across many balanced partitions, and the running total is assembled from:

* the running total inside the partition (a window per partition and key,
  never larger than one partition);
* a carry for the first key of each partition: the key's total in earlier
  partitions. Keys are sorted across partitions, so only the first key of a
  partition can have earlier rows, and they sit at the end of the partitions
  just before it. The carry is built from one row per partition (its last
  key and that key's total there), so it is broadcast with a bound of one
  row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.numbering import range_tagged


def running_totals(rows: DataFrame, key: str, order: str, value: str, out: str,
                   num_partitions: int | None = None) -> DataFrame:
    """(key, order, out): the sum of ``value`` over the key's rows up to and
    including each row, in ``order``. (key, order) must be unique and not
    null; sum peers first when several rows share an order value."""
    tagged = range_tagged(rows.select(key, order, value), [F.col(key), F.col(order)],
                          num_partitions)
    upto = (Window.partitionBy("_pid", key).orderBy("_idx")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.select("_pid", key, order, F.sum(value).over(upto).alias("_local"))
    bounds = tagged.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    last_totals = (tagged.join(F.broadcast(bounds), "_pid")
                   .where(F.col(key) == F.col("_last"))
                   .groupBy("_pid", "_last").agg(F.sum(value).alias("_total")))
    # Tables below hold one row per non-empty partition.
    before = Window.partitionBy("_last").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = last_totals.select(F.col("_pid").alias("_prev"), "_last",
                                    F.sum("_total").over(before).alias("_cum"))
    previous = bounds.select("_pid", "_first",
                             F.lag("_pid").over(Window.orderBy("_pid")).alias("_prev"))
    carry = (previous.join(cumulative, (previous["_prev"] == cumulative["_prev"])
                           & (previous["_first"] == cumulative["_last"]))
             .select("_pid", F.col("_first").alias(key), F.col("_cum").alias("_carry")))
    joined = local.join(F.broadcast(carry), ["_pid", key], "left")
    return joined.select(key, order, (F.col("_local") + F.coalesce(
        "_carry", F.lit(0).cast(local.schema["_local"].dataType))).alias(out))
