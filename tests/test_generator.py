"""The shop generator: rows equal the DuckDB statement of the same draws, the
value domains hold, and the shop's own checks find the generated tables
consistent."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.plans import integrity, reports
from shoplens.sources import generator as gen
from tests.sqlcheck import _close, _norm, _sort_key

AS_OF = dt.date(2025, 11, 8)
SIZES = dict(customers=75, products=80, orders=120, seed=3, as_of=AS_OF)


@pytest.fixture(scope="module")
def shop(spark):
    # A block of 7 orders makes the line numbering cross many blocks.
    return gen.generate_shop(spark, block_rows=7, **SIZES)


@pytest.mark.parametrize("table", ["customers", "products", "order_headers", "order_lines",
                                   "payments"])
def test_rows_equal_duckdb(shop, table):
    con = duckdb.connect()
    cur = con.execute(gen.render_generated_sql(table, **SIZES))
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_sort_key)
    con.close()
    df = shop[table]
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


def test_value_domains(shop):
    customers = shop["customers"].collect()
    assert [c.customer_id for c in sorted(customers)] == list(range(1, 76))
    for c in customers:
        first, last = c.name.split(" ")
        assert first in gen.FIRST_NAMES and last in gen.LAST_NAMES
        assert c.email == f"{first.lower()}.{last.lower()}{c.customer_id}@example.com"
        _, area, exchange, line = c.phone.split("-")
        assert 200 <= int(area) <= 999 and 200 <= int(exchange) <= 999
        assert 1000 <= int(line) <= 9999
        assert c.city in gen.CITIES
    bands = {c: (lo, hi) for c, lo, hi in gen.PRICE_BANDS}
    prices = {}
    for p in shop["products"].collect():
        adjective, noun = p.product_name.split(" ")
        assert adjective in gen.PRODUCT_ADJECTIVES and noun in gen.PRODUCT_NOUNS
        lo, hi = bands[p.category]
        assert lo <= p.price <= hi
        prices[p.product_id] = p.price
    statuses = {s for s, _ in gen.STATUS_WEIGHTS}
    dates = {}
    for o in shop["order_headers"].collect():
        assert 1 <= o.customer_id <= 75
        assert o.order_status in statuses
        assert 1 <= (AS_OF - o.order_date.date()).days <= 365
        assert 8 <= o.order_date.hour <= 22
        dates[o.order_id] = o.order_date
    lines = shop["order_lines"].collect()
    assert sorted(r.item_id for r in lines) == list(range(1, len(lines) + 1))
    per_order, totals = {}, {}
    for r in lines:
        per_order[r.order_id] = per_order.get(r.order_id, 0) + 1
        totals[r.order_id] = totals.get(r.order_id, 0) + r.quantity * r.unit_price
        assert 1 <= r.quantity <= 5
        factor = r.unit_price / prices[r.product_id]
        assert Decimal("0.85") - Decimal("0.01") <= factor <= Decimal("1.15") + Decimal("0.01")
    assert set(per_order) == set(range(1, 121))
    assert all(1 <= n <= 5 for n in per_order.values())
    # Items are numbered in order of the order id.
    by_item = sorted(lines, key=lambda r: r.item_id)
    assert [r.order_id for r in by_item] == sorted(r.order_id for r in by_item)
    payments = shop["payments"].collect()
    assert len(payments) == 120
    for p in payments:
        assert p.payment_id == p.order_id
        assert p.amount == totals[p.order_id]
        delay = p.payment_date - dates[p.order_id]
        assert delay.seconds == 0 and 0 <= delay.days <= 7
        assert p.payment_method in gen.PAYMENT_METHODS


def test_same_rows_whatever_the_blocks_and_partitions(spark, shop):
    other = gen.generate_shop(spark, block_rows=1000, **SIZES)
    for name in ["order_lines", "payments"]:
        a = shop[name].repartition(3)
        b = other[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_other_seeds_and_sizes(spark):
    small = gen.generate_shop(spark, customers=5, products=1, orders=40, seed=11, as_of=AS_OF)
    lines = small["order_lines"]
    assert lines.select(F.countDistinct("product_id")).first()[0] == 1
    assert small["order_headers"].select(F.max("customer_id")).first()[0] <= 5
    other_seed = gen.generate_shop(spark, seed=12, as_of=AS_OF)["customers"]
    assert other_seed.exceptAll(gen.generate_shop(spark, seed=3, as_of=AS_OF)["customers"]
                                ).count() > 0
    with pytest.raises(ValueError):
        gen.generate_shop(spark, orders=0)


def test_written_shop_passes_the_shop_checks(spark, tmp_path):
    out = str(tmp_path / "shop")
    paths = gen.write_generated_shop(spark, out, block_rows=13, **SIZES)
    assert sorted(paths) == sorted(["customers", "products", "order_headers", "order_lines",
                                    "payments"])
    assert all(os.path.isdir(p) for p in paths.values())
    assert integrity.primary_key_violations(spark, out).count() == 0
    assert integrity.foreign_key_orphans(spark, out).count() == 0
    assert integrity.payment_mismatches(spark, out).count() == 0
    assert integrity.price_deviation_lines(spark, out).count() == 0
    assert integrity.invalid_customer_contacts(spark, out).count() == 0
    report = reports.order_value_report(spark, out)
    assert report.count() == 120
    with pytest.raises(Exception):
        gen.write_generated_shop(spark, out, **SIZES)


def test_written_csv_reads_back(spark, tmp_path):
    from shoplens.schemas import TABLES
    from shoplens.sources.csv_files import csv_scan

    out = str(tmp_path / "csv")
    paths = gen.write_generated_shop(spark, out, fmt="csv", **SIZES)
    shop = gen.generate_shop(spark, **SIZES)
    for name, path in paths.items():
        back = csv_scan(spark, path, TABLES[name])
        assert back.exceptAll(shop[name]).count() == 0
        assert shop[name].exceptAll(back).count() == 0
