"""Sales reports over delivered lines.

Every report shares three additive measures (see
:func:`starmart.functions.money.sales_measures`). Reports keyed by a dimension
attribute first aggregate lines on the fact's own key (product, customer), so the
join with the dimension sees one row per key instead of one row per line, and a
hot product, seller or customer is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import day_type
from starmart.functions.money import as_money, finish_measures, half_up_div, merge_measures, sales_measures
from starmart.operators.star import delivered_orders

TOP_N = 10


def _by_dimension(lines: DataFrame, fact_key: str, dim: DataFrame, attrs: list[str], extra_keys: list = ()) -> DataFrame:
    """Pre-aggregate lines on ``fact_key`` (+ extra keys), attach ``attrs`` of ``dim``."""
    pre = lines.groupBy(fact_key, *extra_keys).agg(*sales_measures())
    return pre.join(dim.select(fact_key, *attrs), fact_key, "left")


def category_revenue(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines, revenue and mean item price for every category, untruncated.

    Lines of products absent from the dimension form one group with category NULL.
    """
    per_product = _by_dimension(lines, "product_id", dim_product, ["category"])
    return per_product.groupBy("category").agg(*merge_measures()).select("category", *finish_measures())


def top_categories(lines: DataFrame, dim_product: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` categories with the most revenue; NULL revenue last, ties by category.

    Planned as a top-k (``TakeOrderedAndProject``) over the per-category rows.
    """
    return category_revenue(lines, dim_product).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()
    ).limit(n)


def monthly_trend(lines: DataFrame, dim_time: DataFrame | None = None) -> DataFrame:
    """Measures per calendar month of purchase, in time order, the NULL-time row first.

    By default year and month are derived from each line's own timestamp. With
    ``dim_time`` they are looked up in the time dimension instead (a left join on
    the exact timestamp); the dimension holds every non-NULL timestamp once, so
    both give the same rows, and the default avoids a shuffle of the lines.
    """
    ts = F.col("purchased_at")
    if dim_time is not None:
        dated = lines.join(dim_time.select("ts", "year", "month"), lines["purchased_at"] == dim_time["ts"], "left")
        grouped = dated.groupBy("year", "month")
    else:
        grouped = lines.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
    return (
        grouped.agg(*sales_measures())
        .select("year", "month", *finish_measures())
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def quarterly_trend(lines: DataFrame) -> DataFrame:
    """Measures per calendar quarter of purchase, in time order, the NULL-time row first."""
    ts = F.col("purchased_at")
    return (
        lines.groupBy(F.year(ts).alias("year"), F.quarter(ts).alias("quarter"))
        .agg(*sales_measures())
        .select("year", "quarter", *finish_measures())
        .orderBy(F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first())
    )


def category_monthly_trend(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Measures per (category, year, month) of purchase; empty combinations are absent."""
    ts = F.col("purchased_at")
    dated = lines.select("product_id", "price", F.year(ts).alias("year"), F.month(ts).alias("month"))
    pre = _by_dimension(dated, "product_id", dim_product, ["category"], ["year", "month"])
    return pre.groupBy("category", "year", "month").agg(*merge_measures()).select(
        "category", "year", "month", *finish_measures()
    )


def customer_profile(lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """Frequency (lines, not orders) and monetary profile per ``key``; no recency."""
    return lines.groupBy(key).agg(*sales_measures()).select(key, *finish_measures())


def _per_customer(lines: DataFrame) -> DataFrame:
    """Measures and distinct orders per customer id.

    An order belongs to exactly one customer id, so distinct order counts add up
    over any grouping of customer ids.
    """
    return lines.groupBy("customer_id").agg(*sales_measures(), F.count_distinct("order_id").alias("n_orders"))


def person_profile(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The profile per person (``customer_unique_id``), joining all ids of one person.

    Lines of ids absent from the customer dimension form one group with person NULL.
    """
    per_customer = _per_customer(lines).join(dim_customer.select("customer_id", "person_id"), "customer_id", "left")
    return per_customer.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_customer_ids"),
        F.sum("n_orders").alias("n_orders"),
        *merge_measures(),
    ).select(
        "person_id",
        F.col("n_customer_ids").cast("bigint").alias("n_customer_ids"),
        F.col("n_orders").cast("bigint").alias("n_orders"),
        *finish_measures(),
    )


def sales_kpis(lines: DataFrame) -> DataFrame:
    """One row of headline figures; freight excluded. Counts are 0 with no lines."""
    return kpis_of_orders(lines.groupBy("order_id").agg(*sales_measures()))


def kpis_of_orders(per_order: DataFrame) -> DataFrame:
    """Headline figures from one row of measures per order."""
    totals = per_order.agg(F.count(F.lit(1)).alias("n_orders"), *merge_measures())
    return totals.select(
        as_money(F.col("revenue")).alias("revenue"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.col("n_orders").cast("bigint").alias("n_orders"),
        half_up_div(F.col("revenue"), F.col("n_priced")).alias("avg_price"),
        half_up_div(F.col("revenue"), F.col("n_orders")).alias("avg_order_value"),
    )


def sales_by_seller(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: state, lines, distinct orders, revenue, freight and mean item price.

    Aggregated per seller before the seller lookup; the distinct-order count is
    planned as a (seller, order) partial aggregation, which spreads a hot seller.
    """
    per_seller = lines.groupBy("seller_id").agg(
        *sales_measures(),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("freight").alias("freight"),
    )
    states = sellers.select("seller_id", F.col("seller_state"))
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_orders").cast("bigint").alias("n_orders"),
        as_money(F.col("revenue")).alias("revenue"),
        as_money(F.col("freight")).alias("freight"),
        half_up_div(F.col("revenue"), F.col("n_priced")).alias("avg_price"),
    )


def sales_by_customer_state(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer state: lines, distinct orders, distinct customers, revenue, mean price."""
    per_customer = _per_customer(lines).join(dim_customer.select("customer_id", "state"), "customer_id", "left")
    return per_customer.groupBy("state").agg(
        F.sum("n_orders").alias("n_orders"),
        F.count(F.lit(1)).alias("n_customers"),
        *merge_measures(),
    ).select(
        "state",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
        as_money(F.col("revenue")).alias("revenue"),
        half_up_div(F.col("revenue"), F.col("n_priced")).alias("avg_price"),
    )


def sales_by_day_type(lines: DataFrame) -> DataFrame:
    """Weekend versus business-day sales; NULL purchase time forms its own group.

    All lines of an order share its purchase time, so lines are first combined per
    order; the second aggregation then sees one row per order.
    """
    per_order = lines.groupBy("order_id", day_type(F.col("purchased_at")).alias("day_type")).agg(*sales_measures())
    return per_order.groupBy("day_type").agg(F.count(F.lit(1)).alias("n_orders"), *merge_measures()).select(
        "day_type",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_orders").cast("bigint").alias("n_orders"),
        as_money(F.col("revenue")).alias("revenue"),
        half_up_div(F.col("revenue"), F.col("n_priced")).alias("avg_price"),
    )


def monthly_order_kpis(lines: DataFrame) -> DataFrame:
    """True order counts per purchase month: orders, buying ids, revenue, mean order value."""
    ts = F.col("purchased_at")
    per_order = lines.groupBy("order_id", "customer_id", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.sum("price").alias("revenue")
    )
    return per_order.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("revenue").alias("revenue"),
    ).select(
        "year",
        "month",
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
        as_money(F.col("revenue")).alias("revenue"),
        half_up_div(F.col("revenue"), F.col("n_orders")).alias("avg_order_value"),
    )


def repeat_buyers(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """People by their number of delivered orders; ids absent from the dimension are left out."""
    orders = lines.select("order_id", "customer_id").distinct()
    per_person = (
        orders.join(dim_customer.select("customer_id", "person_id"), "customer_id", "inner")
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    hist = per_person.groupBy("n_orders").agg(F.count(F.lit(1)).alias("n_persons"))
    # One row per distinct order count: a tiny table, so an unpartitioned window is cheap.
    total = F.sum("n_persons").over(Window.partitionBy())
    return hist.select(
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("n_persons").cast("bigint").alias("n_persons"),
        (F.col("n_persons") * 100.0 / total).cast("double").alias("pct_persons"),
    )


def approx_monthly_customers(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact lines and an HLL estimate of distinct buying ids per purchase month.

    The sketch is mergeable, so per-month sketches can also be stored and unioned
    over any range of months. ``lg_k = 14`` gives a relative standard error of
    about 0.8%; small counts are held exactly by the sketch's coupon list.
    """
    ts = F.col("purchased_at")
    return lines.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("n_customers_est"),
    )


def approx_price_quantiles(lines: DataFrame, dim_product: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of item price per category (rank error 1/accuracy).

    Each returned value is one of the group's prices. Quantile summaries are
    aggregated map-side and merged, so a large category never gathers in one task.
    """
    cats = dim_product.select("product_id", "category")
    priced = lines.select("product_id", "price").join(cats, "product_id", "left")
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy("category").agg(F.count("price").alias("n_prices"), q.alias("q")).select(
        "category",
        F.col("n_prices").cast("bigint").alias("n_prices"),
        as_money(F.col("q")[0]).alias("p50"),
        as_money(F.col("q")[1]).alias("p90"),
        as_money(F.col("q")[2]).alias("p99"),
    )


def payment_reconciliation(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per delivered order with lines: line count, price + freight total, amount paid, gap.

    Lines and payments are each reduced to one row per order before the joins, which
    all use ``order_id`` and so share one partitioning.
    """
    per_order_lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total"),
    )
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    delivered = delivered_orders(orders).select("order_id")
    joined = per_order_lines.join(delivered, "order_id", "inner").join(paid, "order_id", "left")
    return joined.select(
        "order_id",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        as_money(F.col("items_total")).alias("items_total"),
        as_money(F.col("paid")).alias("paid"),
        as_money(F.col("paid") - F.col("items_total")).alias("gap"),
    )


def sales_wide_view(
    items: DataFrame,
    orders: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Each fact line with category, customer place, seller state and calendar labels.

    The customer's place is attached to the delivered orders before they meet the
    lines, so only the orders are shuffled by customer id; the lines are shuffled
    once, by order id. Payment columns are not part of the view, so payments are
    not read. Dimensions are unique on
    their keys, so the row count equals the fact's. Spark broadcasts a dimension that is small
    in bytes; others are shuffled and adaptive execution splits partitions of hot keys.
    """
    placed = delivered_orders(orders).join(
        dim_customer.select(
            "customer_id", "person_id", F.col("city").alias("customer_city"), F.col("state").alias("customer_state")
        ),
        "customer_id",
        "left",
    )
    lines = items.select("order_id", "product_id", "seller_id", "price", F.col("freight_value").alias("freight"))
    wide = (
        lines.join(placed, "order_id", "inner")
        .join(dim_product.select("product_id", "category"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    ts = F.col("purchased_at")
    return wide.select(
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "purchased_at",
        "price",
        "freight",
        as_money(F.col("price") + F.col("freight")).alias("line_total"),
        "category",
        "person_id",
        "customer_city",
        "customer_state",
        "seller_state",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.quarter(ts).alias("quarter"),
        day_type(ts).alias("day_type"),
    )
