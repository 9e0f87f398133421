import pytest

from shoplens.plans import reports
from tests.sqlcheck import assert_same

CASES = [
    ("order_value_report", True),
    ("top_orders", True),
    ("line_totals", False),
    ("order_totals", False),
    ("customer_orders", False),
    ("order_lines_joined", False),
    ("lines_with_known_product", False),
    ("price_lines_at_factor", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name, ordered):
    df = getattr(reports, name)(spark, odd_dir)
    assert_same(df, odd_dir, getattr(reports, name.upper() + "_SQL"), ordered=ordered)


def test_top_orders_is_head_of_report(spark, sf_small):
    top = reports.top_orders(spark, sf_small).collect()
    report = reports.order_value_report(spark, sf_small).limit(20).collect()
    assert [r.order_id for r in top] == [r.order_id for r in report]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_top_orders_plan_has_no_global_sort(spark, sf_small):
    plan = reports.top_orders(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
