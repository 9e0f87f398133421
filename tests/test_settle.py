"""How the steps that collapse repeats and sum up orders are laid out."""

from shoplens.operators import settle
from shoplens.plans import integrity, sales
from shoplens.sources import warehouse
from tests.fixtures import EDGE_ROWS, write_tables
from tests.sqlcheck import assert_same


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_the_tasks_that_collapse_repeats_follow_the_row_count(spark, monkeypatch):
    monkeypatch.setattr(settle, "ROWS_PER_TASK", 10)
    rows = spark.range(300).selectExpr("id % 200 AS id", "id % 3 = 5 AS flag")
    once = settle.distinct_rows(rows)
    assert once.rdd.getNumPartitions() == 31
    assert sorted(r.id for r in once.collect()) == list(range(200))


def test_product_sales_shuffle_each_line_once(spark, edge_dir, capsys):
    text = plan(sales.product_sales_summary(spark, edge_dir), capsys)
    assert len([x for x in text.splitlines() if "Exchange hashpartitioning" in x and "order_id" in x]) == 1


def test_payment_rule_needs_no_join(spark, edge_dir, tmp_path, capsys):
    assert "Join" not in plan(integrity.payment_mismatches(spark, edge_dir), capsys)
    # Made-up rows: order 1 is sent again with another status, so it is left out though
    # it is paid; order 70 has lines and a payment but no header.
    header, line, payment = (EDGE_ROWS[t][0] for t in ("order_headers", "order_lines", "payments"))
    rows = EDGE_ROWS | {"order_headers": EDGE_ROWS["order_headers"] + [header[:3] + ("other",)],
                        "order_lines": EDGE_ROWS["order_lines"] + [(70, 70) + line[2:]],
                        "payments": EDGE_ROWS["payments"] + [(70, 70) + payment[2:], (71,) + payment[1:]]}
    folder = write_tables(spark, str(tmp_path / "shop"), rows)
    found = integrity.payment_mismatches(spark, folder)
    assert {r.reason for r in found.collect() if r.order_id in (header[0], 70)} == {"unknown_order"}
    assert_same(found, folder, integrity.PAYMENT_MISMATCHES_SQL)


def test_rows_to_load_are_found_in_one_shuffle(spark, capsys):
    # Made-up rows: 1 is repeated, 2 and the missing id each have two versions.
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, None), (2, None), (3, None), (None, "a"), (None, "b")]
    classified = warehouse.classify_for_load(spark.createDataFrame(rows, "id long, city string"), "id")
    load, conflict = (None, warehouse.LOAD), (warehouse.CONFLICT, warehouse.QUARANTINE)
    assert sorted(map(tuple, classified.collect()), key=str) == sorted(
        [(1, "a", *load), (3, None, *load)]
        + [(*row, *conflict) for row in ((2, "a"), (2, None), (None, "a"), (None, "b"))], key=str)
    text = plan(classified.where(f"status = '{warehouse.LOAD}'"), capsys)
    assert text.count("Exchange") == 1 and "Join" not in text
