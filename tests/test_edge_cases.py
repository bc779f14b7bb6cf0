"""Operators on the invented edge-case tables, with hand-computed results."""

from decimal import Decimal as D

import pytest

from fixtures import catalog
from starmart.operators import audit, sales, star


@pytest.fixture(scope="module")
def cat(spark):
    return catalog(spark)


@pytest.fixture(scope="module")
def lines(cat):
    return star.delivered_lines(cat["order_items"], cat["shop_orders"])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_status_counts_keep_case_and_order(cat):
    got = [tuple(r) for r in audit.value_counts(cat["shop_orders"], "order_status").collect()]
    assert got == [("delivered", 5), ("Delivered", 1), ("canceled", 1)]


def test_null_profile_counts_only_nulls(cat):
    got = dict(rows(audit.null_profile(cat["shop_orders"])))
    assert got["order_purchase_timestamp"] == 1
    assert got["order_id"] == 0 and got["order_approved_at"] == 7


def test_null_profile_of_empty_table_is_zero(spark, cat):
    empty = cat["shop_orders"].limit(0)
    assert {n for _, n in rows(audit.null_profile(empty))} == {0}


def test_dim_customer_survivor(cat):
    got = {r.customer_id: r for r in star.dim_customer(cat["shop_customers"]).collect()}
    assert len(got) == 4
    assert (got["c1"].city, got["c1"].postal_code, got["c1"].person_id) == ("alpha", "01037", "u1")


def test_dim_product_fallback(cat):
    got = dict((r.product_id, r.category) for r in star.dim_product(cat["products"], cat["category_names"]).collect())
    assert got == {"p1": "toys", "p2": "sin_categoria", "p3": "sin_categoria"}


def test_dim_time_grain_and_labels(cat):
    got = rows(star.dim_time(cat["shop_orders"]).select("ts", "day_of_week", "day_type"))
    assert len(got) == 5
    labels = [(r[1], r[2]) for r in got]
    assert labels.count((7, "Fin de semana")) == 2
    assert (1, "Fin de semana") in labels and (2, "Día hábil") in labels


def test_payment_rollup(cat):
    got = {r.order_id: (r.order_paid, r.installments) for r in star.payment_rollup(cat["order_payments"]).collect()}
    assert len(got) == 4 and got["o1"] == (D("27.50"), 3)


def test_fact_sales(cat):
    fact = star.fact_sales(cat["order_items"], cat["shop_orders"], cat["order_payments"])
    got = fact.collect()
    assert len(got) == 7
    o4 = [r for r in got if r.order_id == "o4"][0]
    assert o4.order_paid is None and o4.line_total is None
    assert {r.order_paid for r in got if r.order_id == "o1"} == {D("27.50")}


def test_top_categories(cat, lines):
    dim = star.dim_product(cat["products"], cat["category_names"])
    got = [tuple(r) for r in sales.top_categories(lines, dim).collect()]
    assert got == [
        ("sin_categoria", 2, D("25.01"), D("12.51")),
        ("toys", 4, D("22.01"), D("5.50")),
        (None, 1, D("7.00"), D("7.00")),
    ]


def test_monthly_trend(lines):
    got = [tuple(r) for r in sales.monthly_trend(lines).collect()]
    assert got == [
        (None, None, 2, D("2.01"), D("1.01")),
        (2018, 1, 4, D("45.01"), D("11.25")),
        (2018, 3, 1, D("7.00"), D("7.00")),
    ]


def test_customer_profile(lines):
    got = rows(sales.customer_profile(lines))
    assert got == [
        ("c1", 3, D("25.00"), D("8.33")),
        ("c2", 1, D("20.01"), D("20.01")),
        ("c3", 1, D("7.00"), D("7.00")),
        ("c4", 2, D("2.01"), D("1.01")),
    ]


def test_sales_kpis(lines):
    assert [tuple(r) for r in sales.sales_kpis(lines).collect()] == [(D("54.02"), 7, 4, D("7.72"), D("13.51"))]


def test_sales_kpis_without_lines(lines):
    assert [tuple(r) for r in sales.sales_kpis(lines.limit(0)).collect()] == [(None, 0, 0, None, None)]


def test_person_profile_joins_ids_of_one_person(cat, lines):
    got = {r.person_id: r for r in sales.person_profile(lines, star.dim_customer(cat["shop_customers"])).collect()}
    assert (got["u1"].n_customer_ids, got["u1"].n_orders, got["u1"].n_lines) == (2, 2, 4)


def test_untranslated_categories(cat):
    assert rows(audit.untranslated_categories(cat["products"], cat["category_names"])) == [("rara", 1)]


def test_orphans(cat):
    got = {r.relation: (r.n_rows, r.n_orphans) for r in audit.orphan_reference_audit(cat).collect()}
    assert got["order_items.order_id->shop_orders.order_id"] == (10, 1)
    assert got["order_items.product_id->products.product_id"] == (10, 1)
    assert got["shop_orders.customer_id->shop_customers.customer_id"] == (7, 1)


def test_key_profile_counts_copies(cat):
    got = audit.key_profile(cat["order_items"], ["order_id", "order_item_id"]).first()
    assert (got.n_rows, got.n_distinct_keys, got.n_repeated_keys, got.n_copy_rows) == (10, 9, 1, 1)


def test_half_up_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    from starmart.functions.money import half_up_div

    df = spark.createDataFrame([(D("2.01"), 2), (D("0.05"), 10), (D("-2.01"), 2), (D("1.00"), 3)], "t decimal(28,2), n long")
    got = [r[0] for r in df.select(half_up_div(F.col("t"), F.col("n"))).collect()]
    assert got == [D("1.01"), D("0.01"), D("-1.01"), D("0.33")]


def test_payment_reconciliation(cat):
    got = {r.order_id: r for r in sales.payment_reconciliation(cat["order_items"], cat["shop_orders"], cat["order_payments"]).collect()}
    assert set(got) == {"o1", "o2", "o4", "o5"}
    assert (got["o1"].items_total, got["o1"].paid, got["o1"].gap) == (D("27.50"), D("27.50"), D("0.00"))
    assert got["o4"].items_total is None and got["o4"].paid is None


def test_monthly_trend_through_the_time_dimension(cat, lines):
    via_dim = sales.monthly_trend(lines, star.dim_time(cat["shop_orders"])).collect()
    assert via_dim == sales.monthly_trend(lines).collect()


def test_half_up_rounding_matches_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP

    from pyspark.sql import functions as F

    from starmart.functions.money import half_up_div

    rnd = random.Random(11)
    rows = []
    for _ in range(3000):
        n = rnd.choice([1, 2, 3, 7, 8, 200, 10**6, 10**10, rnd.randint(1, 10**12)])
        cents = rnd.randint(-(10**15), 10**15)
        if rnd.random() < 0.3:
            # A total sitting exactly on a half cent of the mean.
            cents = (2 * rnd.randint(-(10**6), 10**6) + 1) * n // 2 if n % 2 == 0 else cents
        rows.append((D(cents) / 100, n))
    df = spark.createDataFrame(rows, "t decimal(28,2), n long")
    got = df.select("t", "n", half_up_div(F.col("t"), F.col("n")).alias("m")).collect()
    for r in got:
        exact = (r.t / D(r.n)).quantize(D("0.01"), rounding=ROUND_HALF_UP) if abs(r.t / D(r.n)) < D(10) ** 15 else None
        if exact is not None:
            assert r.m == exact, (r.t, r.n, r.m, exact)
