"""Sketch and sample results checked against exact answers computed here."""

import math

import duckdb

from shoplens.plans import approximate
from tests.sqlcheck import SHOP_TABLES


def duck(tables_dir, sql):
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def test_distinct_customers_within_error(spark, sf_medium, odd_dir):
    for tables_dir in (sf_medium, odd_dir):
        got = {r.month: r.customers_est
               for r in approximate.approx_distinct_customers_by_month(spark, tables_dir).collect()}
        exact = dict(duck(tables_dir, """
            SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id)
            FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
            GROUP BY 1"""))
        assert set(got) == set(exact)
        for month, n in exact.items():
            if n < 100:
                assert got[month] == n
            else:
                assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_are_values_of_the_right_rank(spark, sf_medium):
    got = {r.month: r for r in approximate.approx_order_value_quantiles(spark, sf_medium).collect()}
    values = duck(sf_medium, """
        WITH d AS (SELECT DISTINCT * FROM order_headers),
        s AS (SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY 1 HAVING count(*) = 1)),
        l AS (SELECT DISTINCT * FROM order_lines)
        SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS m,
               CAST(sum(l.quantity * l.unit_price) AS DOUBLE) AS v
        FROM s JOIN l ON l.order_id = s.order_id WHERE s.order_date IS NOT NULL
        GROUP BY s.order_id, m HAVING sum(l.quantity * l.unit_price) IS NOT NULL""")
    by_month = {}
    for m, v in values:
        by_month.setdefault(m, []).append(v)
    assert set(by_month) == set(got)
    for m, vs in by_month.items():
        vs.sort()
        n = len(vs)
        assert got[m].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[m], name)
            ranks = [i + 1 for i, v in enumerate(vs) if math.isclose(v, value, abs_tol=1e-6)]
            assert ranks, f"{name} of {m} is not an order value"
            slack = max(1.0, 0.01 * n)
            assert any(abs(r - q * n) <= slack + 1 for r in ranks)


def test_stratified_sample(spark, sf_medium):
    sample = approximate.stratified_order_sample(spark, sf_medium)
    rows = sample.collect()
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids))
    strata = dict(duck(sf_medium, """
        WITH d AS (SELECT DISTINCT * FROM order_headers),
        s AS (SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY 1 HAVING count(*) = 1))
        SELECT lower(trim(order_status)), count(*) FROM s GROUP BY 1"""))
    kept = {}
    for r in rows:
        key = r.order_status.strip().lower() if r.order_status is not None else None
        kept[key] = kept.get(key, 0) + 1
    assert set(kept) == set(strata)
    for stratum, n in strata.items():
        expected = 0.01 * n
        assert abs(kept[stratum] - expected) <= 4 * math.sqrt(expected) + 1
    again = approximate.stratified_order_sample(spark, sf_medium)
    assert sorted(ids) == sorted(r.order_id for r in again.repartition(3).collect())
