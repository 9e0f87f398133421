"""Products bought together: odd lines, and how lines are shuffled."""

from shoplens.plans import baskets
from tests.fixtures import EDGE_ROWS, write_tables
from tests.sqlcheck import assert_same


def test_pairs_of_odd_lines(spark, tmp_path):
    # Made-up lines as (order, product): repeats, missing orders and missing products.
    held = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 2), (3, 1), (4, 1), (4, 2), (4, 3), (5, 3), (5, 1),
            (6, None), (6, 1), (7, None), (None, 1), (None, 2), (None, 3), (None, None)]
    lines = [(k, *pair, 1, None) for k, pair in enumerate(held)]
    folder = write_tables(spark, str(tmp_path / "shop"), EDGE_ROWS | {"order_lines": lines + lines[:4]})
    found = baskets.product_pair_cooccurrence(spark, folder)
    assert found.collect() == [(1, 2, 4, 4 / 7)]
    assert_same(found, folder, baskets.PRODUCT_PAIR_COOCCURRENCE_SQL)


def test_counts_and_pairs_share_narrow_shuffled_items(spark, edge_dir, capsys):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        capsys.readouterr()
        baskets.product_pair_cooccurrence(spark, edge_dir).explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    shuffles = [x for x in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in x]
    assert not [x for x in shuffles if "item_id" in x or "unit_price" in x]
    assert len([x for x in shuffles if "REPARTITION_BY_NUM" in x and "ReusedExchange" not in x]) == 1
