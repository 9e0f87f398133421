"""Streaming jobs give the batch answer for any batching and after restarts."""

from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.sources.shop_tables import read_shop_table
from shoplens.streaming import jobs
from shoplens.streaming.merge import MERGE_ORDER_TOTALS_SQL, merge_lines, read_totals


def split_into_files(spark, tables_dir, name, folder, parts=4):
    """Writes the table as ``parts`` files (by key hash) plus a final file
    that repeats some rows, as a stream would deliver them late."""
    df = read_shop_table(spark, tables_dir, name)
    key = df.columns[0]
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    late = f"{folder}/part-late"
    df.where(bucket == 0).limit(50).coalesce(1).write.parquet(late)
    paths.append(late)
    return paths


def deliver(spark, paths, inbox, start, upto):
    """Adds the part files ``start..upto-1`` to the stream's inbox folder."""
    for path in paths[start:upto]:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(inbox)


def test_merge_rewrites_only_touched_ranges(spark, tmp_path):
    # Made-up lines: orders 1-3 and 25 in ranges of ten, one line without an
    # order and one without an item id.
    schema = "item_id long, order_id long, product_id long, quantity int, unit_price decimal(18,2)"
    d = Decimal
    first = [(1, 1, 1, 2, d("1.50")), (2, 1, 2, 1, d("3.00")), (3, 2, 1, 1, d("2.00")), (21, 25, 1, 1, d("4.00")),
             (30, None, 1, 1, d("1.00")), (None, 3, 1, 1, d("5.00"))]
    path = str(tmp_path)
    merge_lines(spark.createDataFrame(first, schema), path, 10)
    before = set((tmp_path / "totals").glob("range=*/*.parquet"))
    second = spark.createDataFrame([(22, 25, 2, 3, d("1.00")), (21, 25, 1, 1, d("4.00"))], schema)
    for _ in range(2):
        merge_lines(second, path, 10)
        kept = before & set((tmp_path / "totals").glob("range=*/*.parquet"))
        assert {f.parent.name for f in kept} == {"range=0", "range=-1"}
        got = {r.order_id: (r.amount, r.line_count) for r in read_totals(spark, path).collect()}
        assert got == {1: (d("6.00"), 2), 2: (d("2.00"), 1), 3: (d("5.00"), 1), 25: (d("7.00"), 2), None: (d("1.00"), 1)}
