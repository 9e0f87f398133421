"""Hand-checked answers on the tiny edge-case shop."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import timestamp_text
from shoplens.plans import dashboard, integrity, reports
from shoplens.plans.dashboard import payments_view, search_rows
from shoplens.plans.integrity import email_is_valid


def test_order_value_report_order_and_values(spark, edge_dir):
    rows = [tuple(r) for r in reports.order_value_report(spark, edge_dir).collect()]
    assert rows == [
        (1, "Ada Vale", 1, Decimal("30.00"), 2),   # repeated product twice, unknown dropped
        (2, "Ada Vale", 2, Decimal("30.00"), 1),   # cancelled stays; tie by order id
        (2, "Ada Vale", 5, None, 1),               # null total sorts last
    ]


def test_kpis(spark, edge_dir):
    row = dashboard.dashboard_kpis(spark, edge_dir).collect()[0]
    assert tuple(row) == (3, 2, 5, Decimal("74.00"))


def test_foreign_key_orphans(spark, edge_dir):
    got = {tuple(r) for r in integrity.foreign_key_orphans(spark, edge_dir).collect()}
    assert got == {("order_headers", "customer_id", 4, 99), ("order_lines", "product_id", 3, 99)}


def test_payment_mismatches(spark, edge_dir):
    got = {tuple(r) for r in integrity.payment_mismatches(spark, edge_dir).collect()}
    assert got == {(3, "no_payment"), (5, "no_payment"), (4, "amount")}


def test_no_key_violations_until_a_row_repeats(spark, edge_dir, tmp_path):
    assert integrity.primary_key_violations(spark, edge_dir).count() == 0
    from tests.fixtures import EDGE_ROWS, write_tables
    rows = dict(EDGE_ROWS)
    rows["customers"] = EDGE_ROWS["customers"] + [EDGE_ROWS["customers"][0]]
    folder = write_tables(spark, str(tmp_path), rows)
    got = [tuple(r) for r in integrity.primary_key_violations(spark, folder).collect()]
    assert got == [("customers", 1, 2, 1)]


def test_price_and_method_text(spark, edge_dir):
    prices = {r.product_id: r.price_text for r in dashboard.products_view(spark, edge_dir).collect()}
    assert prices[2] == "$1234.50"
    methods = {r.payment_id: r.method_text for r in payments_view(spark, edge_dir).collect()}
    assert methods[2] == "store gift_card"


def test_payment_search_terms(spark, edge_dir):
    view = payments_view(spark, edge_dir)
    cells = ["payment_id", "order_id", "payment_date_text", "method_text", "amount_text"]
    cells = [view[c].cast("string") for c in cells]

    def found(term):
        return sorted(r.payment_id for r in search_rows(view, term, cells).collect())

    assert found("CREDIT CARD") == [1]
    assert found("$35.00") == [1]
    assert found("_") == [2]
    assert found("credit_card") == []
    assert found("%") == []
    assert found("") == [1, 2, 3]


def test_unknown_orders_skip_payments_without_an_order_id(spark, tmp_path):
    from tests.fixtures import EDGE_ROWS, write_tables
    from tests.sqlcheck import assert_same
    rows = dict(EDGE_ROWS)
    first = EDGE_ROWS["payments"][0]
    # Made-up payments: one for an order that does not exist, one without an order id.
    rows["payments"] = EDGE_ROWS["payments"] + [(90,) + (77,) + first[2:],
                                                (91,) + (None,) + first[2:]]
    folder = write_tables(spark, str(tmp_path / "shop"), rows)
    got = {tuple(r) for r in integrity.payment_mismatches(spark, folder).collect()}
    assert (77, "unknown_order") in got
    assert all(order_id is not None for order_id, _ in got)
    assert_same(integrity.payment_mismatches(spark, folder), folder,
                integrity.PAYMENT_MISMATCHES_SQL)


def test_streams_read_tables_stored_as_folders(spark, sf_small, tmp_path):
    from shoplens.streaming.jobs import stream_order_status_counts
    for name in ("order_headers", "order_lines", "payments", "customers", "products"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3) \
            .write.parquet(str(tmp_path / f"{name}.parquet"))
    got = sorted(map(tuple, stream_order_status_counts(spark, str(tmp_path)).collect()), key=str)
    assert got and got == sorted(map(tuple, stream_order_status_counts(spark, sf_small).collect()), key=str)


def test_a_lost_snapshot_dataset_is_an_error(spark, sf_small, tmp_path):
    from shoplens.sources import snapshot
    manifest = tmp_path / "lost" / snapshot.MANIFEST
    spark.createDataFrame([("orders", 5)], "dataset string, row_count long").write.json(str(manifest))
    with pytest.raises(snapshot.MissingDataset):
        snapshot.read_json_snapshot(spark, str(tmp_path / "lost"), "orders")


def test_timestamp_text_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks there skip this hour.
        row = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:00' AS t").select(timestamp_text("t")).first()
        assert row[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dots_in_addresses(spark):
    # Made-up addresses: a dot counts with text on both sides of it in the part after the '@'.
    addresses = {"a@b.c": True, "a@.b.c": True, "a@b..c": True, " a@b.c ": True, "a@.b": False, "a@b.": False,
                 "a.b@c": False, "a@b@c.d": False, "a b@c.d": False, "@b.c": False}
    rows = spark.createDataFrame([(a,) for a in addresses], "email string")
    assert {r.email: r.ok for r in rows.select("email", email_is_valid(F.col("email")).alias("ok")).collect()} == addresses
