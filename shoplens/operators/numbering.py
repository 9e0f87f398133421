"""Numbering rows over a whole table without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task. Here rows are range-partitioned on the sort key and sorted within
each partition; each row's place inside its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, row index in
the lower 33), and a tiny table of per-partition row counts, summed in
partition order, gives each partition's offset. That table has one row per
partition, so broadcasting it is bounded by the partition count, not by the
data.

The range bounds are sampled when the exchange runs, so the tagged rows are
checkpointed (to the shared checkpoint folder) before they are counted: the
counts and the rows then come from the same partitioning, and a lost
executor cannot re-sample different bounds for part of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def range_tagged(df: DataFrame, order: list[Column],
                 num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, with ``_pid`` (the
    partition, in ``order``) and ``_idx`` (the row's place in it from 0),
    checkpointed so that later passes see the same partitions."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), 33)))
    ensure_checkpoint_dir(spark)
    return tagged.checkpoint(eager=True)


def global_positions(df: DataFrame, order: list[Column], pos_col: str = "pos",
                     num_partitions: int | None = None,
                     total_col: str | None = None) -> DataFrame:
    """Adds ``pos_col``: the 1-based position of each row in ``order``, and
    optionally ``total_col``: the number of rows.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic and survives task retries.
    """
    tagged = range_tagged(df, order, num_partitions)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_off"),
                            F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"))
    numbered = (tagged.join(F.broadcast(offsets), "_pid", "inner")
                .withColumn(pos_col, F.col("_off") + F.col("_idx") + 1))
    if total_col:
        numbered = numbered.withColumnRenamed("_total", total_col)
    return numbered.drop("_pid", "_idx", "_off", "_total")


def dense_item_numbering(lines: DataFrame) -> DataFrame:
    """Numbers lines 1..N by order_id then item_id (``seq``), and 1.. within
    each order (``position``). Input must hold each item_id once.

    An order's lines are consecutive in ``seq``, so ``position`` is ``seq``
    minus the order's first ``seq`` plus one; the first ``seq`` is a minimum
    per order combined map-side, so no order's lines meet in one task."""
    numbered = global_positions(lines.select("item_id", "order_id"),
                                [F.col("order_id"), F.col("item_id")], "seq")
    first = numbered.groupBy(F.col("order_id").alias("_order")).agg(
        F.min("seq").alias("_first"))
    joined = numbered.join(first, F.col("order_id").eqNullSafe(F.col("_order")))
    return joined.select("item_id", "order_id", "seq",
                         (F.col("seq") - F.col("_first") + 1).cast("int").alias("position"))
