"""The warehouse: full refresh, append, publishing in one step, and counts."""

import pytest
from pyspark.sql import functions as F

from shoplens.schemas import TABLES
from shoplens.sources import warehouse as wh
from shoplens.sources.shop_tables import SchemaMismatch
from tests.fixtures import EDGE_ROWS, write_tables


def contents(spark, database):
    """All rows of all tables, read by name in SQL."""
    views = [view(database, name) for name in TABLES for view in (wh.loaded_view, wh.quarantine_view)]
    return {v.split(".")[1]: sorted(map(str, spark.sql(f"SELECT * FROM {v}").collect())) for v in views}


def test_full_refresh_twice_gives_same_contents(spark, odd_dir):
    target = wh.new_warehouse(spark)
    first = {r.table_name: r for r in wh.load_shop_warehouse(spark, odd_dir, target).collect()}
    before = contents(spark, target)
    second = {r.table_name: r for r in wh.load_shop_warehouse(spark, odd_dir, target).collect()}
    assert first == second and set(first) == set(TABLES)
    assert contents(spark, target) == before
    for name, r in first.items():
        raw = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        assert r.rows_read == raw.count()
        assert r.rows_loaded + r.rows_quarantined == raw.distinct().count()
        loaded = spark.table(wh.loaded_view(target, name))
        assert loaded.count() == r.rows_loaded and loaded.schema == TABLES[name]


def test_schema_mismatch_fails_before_replacing(spark, edge_dir, tmp_path):
    target = wh.new_warehouse(spark)
    wh.load_shop_warehouse(spark, edge_dir, target)
    before = contents(spark, target)
    bad = str(tmp_path / "bad")
    write_tables(spark, bad)
    # Made-up broken export: the payments amount arrives as text.
    spark.createDataFrame([(1, 1, None, "paypal", "9.00")],
                          "payment_id long, order_id long, payment_date timestamp_ntz, "
                          "payment_method string, amount string") \
        .write.mode("overwrite").parquet(f"{bad}/payments.parquet")
    with pytest.raises(SchemaMismatch):
        wh.load_shop_warehouse(spark, bad, target)
    assert contents(spark, target) == before


@pytest.mark.parametrize("stop_at", ["customers", "order_lines"])
def test_stopped_load_leaves_the_old_one(spark, edge_dir, stop_at):
    target = wh.new_warehouse(spark)
    wh.load_shop_warehouse(spark, edge_dir, target)
    before = contents(spark, target)
    tables = {name: spark.createDataFrame(EDGE_ROWS[name][:1], schema) for name, schema in TABLES.items()}
    fault = F.raise_error(F.lit("made-up fault")).cast("string").isNull()
    with pytest.raises(Exception, match="made-up fault"):
        wh.publish_tables(spark, target, tables | {stop_at: tables[stop_at].where(fault)})
    assert contents(spark, target) == before
    wh.publish_tables(spark, target, tables)
    assert {name: len(rows) for name, rows in contents(spark, target).items() if rows} \
        == dict.fromkeys(wh.SQL_NAMES.values(), 1)


def test_only_published_loads_are_read(spark, edge_dir):
    target = wh.new_warehouse(spark)
    for _ in range(2):
        wh.load_shop_warehouse(spark, edge_dir, target)
    read = spark.sql(f"SELECT order_id FROM {target}.orders").inputFiles()
    listed = spark.table(f"{target}.published").first().orders
    assert len(listed) == 1 and read and all(f"load={listed[0]}" in path for path in read)


def test_append_is_idempotent_and_resumes(spark, tmp_path):
    batch = write_tables(spark, str(tmp_path / "batch"))
    partial_rows = dict(EDGE_ROWS)
    partial_rows["order_lines"] = EDGE_ROWS["order_lines"][:3]
    partial_rows["payments"] = []
    partial = write_tables(spark, str(tmp_path / "partial"), partial_rows)
    resumed = wh.new_warehouse(spark)
    wh.append_shop_batch(spark, partial, resumed)
    counts = {r.table_name: r for r in wh.append_shop_batch(spark, batch, resumed).collect()}
    assert counts["order_lines"].rows_appended == 3
    assert counts["order_lines"].rows_skipped == 3
    clean = wh.new_warehouse(spark)
    wh.append_shop_batch(spark, batch, clean)
    assert contents(spark, resumed) == contents(spark, clean)
    again = {r.table_name: r for r in wh.append_shop_batch(spark, batch, clean).collect()}
    assert all(r.rows_appended == 0 for r in again.values())
    assert contents(spark, resumed) == contents(spark, clean)


def test_append_quarantines_changed_rows_once(spark, tmp_path):
    batch = write_tables(spark, str(tmp_path / "batch"))
    target = wh.new_warehouse(spark)
    wh.append_shop_batch(spark, batch, target)
    changed_rows = dict(EDGE_ROWS)
    changed_rows["customers"] = [(1, "Ada Vale", "new@example.com", None, "Dunvessel")]
    changed = write_tables(spark, str(tmp_path / "changed"), changed_rows)
    for _ in range(2):
        counts = {r.table_name: r for r in wh.append_shop_batch(spark, changed, target).collect()}
        assert counts["customers"].rows_quarantined == 1
        assert counts["customers"].rows_appended == 0
    assert [r.reason for r in spark.table(f"{target}.customers_quarantine").collect()] == [wh.EXISTING_CONFLICT]
    assert spark.table(f"{target}.customers").where("customer_id = 1").first().email == "ada.vale1@example.com"


def test_counts_report_unreadable_table(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "t"), skip=("products",))
    # Made-up damage: the products file holds text that is not Parquet.
    with open(f"{folder}/products.parquet", "w") as fh:
        fh.write("not parquet")
    rows = {r.table_name: r for r in wh.verify_table_counts(spark, folder).collect()}
    assert rows["products"].row_count is None and rows["products"].error
    assert rows["customers"].row_count == 3 and rows["customers"].error is None
    with pytest.raises(FileNotFoundError):
        wh.verify_table_counts(spark, str(tmp_path / "missing"))


def test_counts_of_a_warehouse(spark, edge_dir):
    target = wh.new_warehouse(spark)
    wh.load_shop_warehouse(spark, edge_dir, target)
    spark.sql(f"DROP VIEW {target}.products")
    rows = {r.table_name: r for r in wh.warehouse_counts(spark, target).collect()}
    assert rows["products"].row_count is None and rows["products"].error
    assert rows["order_headers"].row_count == len(EDGE_ROWS["order_headers"])
    with pytest.raises(LookupError):
        wh.warehouse_counts(spark, "no_such_warehouse")
