"""Totals that must reconcile across reports, on the generated tables."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from queries import library_query


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_line_counts_and_revenue_reconcile(spark, root):
    q = lambda n: library_query(n)(spark, root)
    fact = q("fact_sales")
    n, rev = fact.count(), total(fact, "price")
    for name in ("category_revenue", "monthly_trend", "quarterly_trend", "customer_profile", "sales_by_seller", "sales_by_day_type"):
        df = q(name)
        assert total(df, "n_lines") == n, name
        assert total(df, "revenue") == rev, name
    kpi = q("sales_kpis").first()
    assert (kpi.n_lines, kpi.revenue) == (n, rev)
    assert kpi.n_orders == fact.select("order_id").distinct().count()


def test_quarters_are_sums_of_months(spark, root):
    months = library_query("monthly_trend")(spark, root).withColumn("quarter", F.ceil(F.col("month") / 3).cast("int"))
    by_q = {(r.year, r.quarter): (r.n, r.rev) for r in months.groupBy("year", "quarter").agg(F.sum("n_lines").alias("n"), F.sum("revenue").alias("rev")).collect()}
    got = {(r.year, r.quarter): (r.n_lines, r.revenue) for r in library_query("quarterly_trend")(spark, root).collect()}
    assert got == by_q


def test_percentages_sum_to_100(spark, root):
    assert abs(total(library_query("repeat_buyers")(spark, root), "pct_persons") - 100) < 1e-9
    assert abs(total(library_query("segment_share")(spark, root), "pct_customers") - 100) < 1e-9
    mix = library_query("segment_state_mix")(spark, root)
    for r in mix.groupBy("state").agg(F.sum("pct_of_state").alias("p")).collect():
        assert abs(r.p - 100) < 1e-9


def test_results_survive_repartitioning(spark, root):
    from starmart.operators import sales, star
    from starmart.sources.catalog import read_source

    items, orders = read_source(spark, root, "order_items"), read_source(spark, root, "shop_orders")
    a = sales.monthly_trend(star.delivered_lines(items, orders)).collect()
    b = sales.monthly_trend(star.delivered_lines(items.repartition(13), orders.repartition(3))).collect()
    assert a == b


def test_approximate_reports_are_within_bounds(spark, root):
    from starmart.operators import sales, star
    from starmart.plans.base import dim_product, lines

    ln = lines(spark, root)
    ts = F.col("purchased_at")
    exact = {
        (r.year, r.month): r.n
        for r in ln.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    for r in sales.approx_monthly_customers(ln).collect():
        e = exact[(r.year, r.month)]
        assert r.n_customers_est == e if e < 100 else abs(r.n_customers_est - e) <= 0.05 * e
    cats = ln.join(dim_product(spark, root).select("product_id", "category"), "product_id", "left")
    prices = {}
    for r in cats.where(F.col("price").isNotNull()).select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    for r in sales.approx_price_quantiles(ln, dim_product(spark, root)).collect():
        vals = prices.get(r.category, [])
        assert r.n_prices == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)
