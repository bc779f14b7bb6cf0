"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import pytest

from oracle import data_dir
from queries import library_query


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_status_filter_reaches_the_orders_scan(spark, root):
    plan = plan_of(library_query("fact_sales")(spark, root))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan


def test_reports_read_only_the_columns_they_use(spark, root):
    plan = plan_of(library_query("monthly_trend")(spark, root))
    items_scan = [line for line in plan.splitlines() if "order_items" in line and "ReadSchema" in line]
    assert items_scan and all("seller_id" not in line and "freight_value" not in line for line in items_scan)


@pytest.mark.parametrize(
    "name",
    ["top_categories", "monthly_trend", "customer_profile", "sales_by_seller", "person_profile", "fact_sales", "key_uniqueness_audit"],
)
def test_no_python_in_the_plan(spark, root, name):
    plan = plan_of(library_query(name)(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_aggregation_is_partial_before_the_shuffle(spark, root):
    plan = plan_of(library_query("sales_by_seller")(spark, root))
    assert "partial_sum" in plan or "partial_count" in plan
