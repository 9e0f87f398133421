"""JSON snapshot and CSV round trips."""

import pytest

from shoplens.plans import reports
from shoplens.schemas import TABLES
from shoplens.sources import snapshot
from shoplens.sources.csv_files import _digits_seen, csv_scan, csv_sink
from shoplens.sources.shop_tables import SchemaMismatch, read_shop_table
from shoplens.sources.warehouse import load_shop_warehouse, new_warehouse
from tests.fixtures import write_tables


def test_snapshot_round_trip(spark, sf_small, tmp_path):
    path = str(tmp_path / "snap")
    counts = {r.dataset: r.row_count
              for r in snapshot.export_json_snapshot(spark, sf_small, path).collect()}
    assert counts["top_orders"] == 20
    top = snapshot.read_json_snapshot(spark, path, "top_orders").collect()
    expected = reports.top_orders(spark, sf_small).drop("rank").collect()
    assert top == expected
    orders = snapshot.read_json_snapshot(spark, path, "orders")
    assert orders.schema == TABLES["order_headers"]
    assert orders.count() == counts["orders"]
    with pytest.raises(snapshot.MissingDataset, match="nope"):
        snapshot.read_json_snapshot(spark, path, "nope")


def test_empty_dataset_is_listed(spark, tmp_path):
    path = str(tmp_path / "snap")
    empty = spark.createDataFrame([], snapshot.TOP_ORDERS_SCHEMA)
    counts = snapshot.write_snapshot(spark, {"top_orders": empty}, path).collect()
    assert [tuple(r) for r in counts] == [("top_orders", 0)]
    assert snapshot.read_json_snapshot(spark, path, "top_orders").count() == 0


def test_csv_round_trip_keeps_values(spark, edge_dir, tmp_path):
    for name, schema in TABLES.items():
        df = read_shop_table(spark, edge_dir, name)
        path = str(tmp_path / name)
        csv_sink(df, path)
        back = csv_scan(spark, path, schema)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_binds_by_name(spark, edge_dir, tmp_path):
    df = read_shop_table(spark, edge_dir, "products")
    path = str(tmp_path / "reordered")
    csv_sink(df.select("price", "category", "product_name", "product_id"), path)
    back = csv_scan(spark, path, TABLES["products"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_keeps_odd_text_apart(spark, tmp_path):
    # Made-up names with everything that could break a CSV field.
    names = [None, "", " ", " outer ", "a,b", 'say "x"', '"', "\\", "a\\\"b", "line\nbreak", "cr\r\nlf", "Zoë 漢字", "#x"]
    rows = [(i, name, None, "", name) for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, TABLES["customers"])
    csv_sink(df, str(tmp_path / "odd"))
    assert sorted(map(tuple, csv_scan(spark, str(tmp_path / "odd"), TABLES["customers"]).collect())) == rows
    with pytest.raises(ValueError, match="declared"):
        csv_scan(spark, str(tmp_path / "odd"), TABLES["products"])


def test_load_fails_on_an_undeclared_column(spark, edge_dir, tmp_path):
    folder = write_tables(spark, str(tmp_path), skip=("products",))
    read_shop_table(spark, edge_dir, "products").selectExpr("*", "1 AS extra") \
        .write.parquet(f"{folder}/products.parquet")
    with pytest.raises(SchemaMismatch, match="undeclared column extra"):
        load_shop_warehouse(spark, folder, new_warehouse(spark))


def test_types_of_undeclared_columns(spark, tmp_path):
    # Made-up file: numbers of several kinds, dates, odd text and empty fields.
    (tmp_path / "a.csv").write_text(
        'id,price,day,note,big,huge,none,late\n1,2,2025-01-02,"a,\n""b""",12345678901234567890,' + "9" * 40 + ',"",1\n'
        '-2,3.125,,,,1,,2\n03,,2025-01-03,7,5,,,x\n')
    rows = csv_scan(spark, str(tmp_path))
    assert [f.dataType.simpleString() for f in rows.schema] == \
        ["bigint", "decimal(38,3)", "string", "string", "decimal(38,0)", "string", "string", "string"]
    assert [r.id for r in rows.collect()] == [1, -2, 3]
    assert rows.first().note == 'a,\n"b"' and rows.first().none is None
    (tmp_path / "a.csv").write_text("id,name\n")
    assert csv_scan(spark, str(tmp_path)).dtypes == [("id", "string"), ("name", "string")]


def test_numbers_are_told_by_one_pattern_match(spark, tmp_path, capsys):
    # Made-up values: signs, leading zeros, long parts, closing line breaks and near misses.
    columns = {"int": ["-7", "007", None], "long": ["-" + "9" * 18, "1", "0"], "broken": ["12\n", "3.25\r\n", "-0.5\n"],
               "wide": ["9" * 20, "0." + "1" * 18, None], "too_wide": ["9" * 20, "0." + "1" * 19, "1"],
               "double_break": ["1\n\n", "2", "3"], "spaced": [" 1", "2", "3"], "point": ["1.", ".5", "1"], "nothing": [None] * 3}
    texts = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    csv_sink(texts, str(tmp_path / "numbers"))
    assert {f.name: f.dataType.simpleString() for f in csv_scan(spark, str(tmp_path / "numbers")).schema} == {
        "int": "bigint", "long": "bigint", "broken": "decimal(38,2)", "wide": "decimal(38,18)", "too_wide": "string",
        "double_break": "string", "spaced": "string", "point": "string", "nothing": "string"}
    capsys.readouterr()
    texts.agg(_digits_seen("int")).explain("simple")
    text = capsys.readouterr().out
    assert "RLIKE" in text and "regexp_extract" not in text
