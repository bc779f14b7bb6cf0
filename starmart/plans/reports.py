"""Sales report queries over delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import sales
from starmart.plans.base import dim_customer, dim_product, lines, source
from starmart.session import new_work_dir
from starmart.sources.parquet import write_table


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_categories(lines(spark, root), dim_product(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_revenue(lines(spark, root), dim_product(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_trend(lines(spark, root))


def quarterly_trend(spark: SparkSession, root: str) -> DataFrame:
    return sales.quarterly_trend(lines(spark, root))


def category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_monthly_trend(lines(spark, root), dim_product(spark, root))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_profile(lines(spark, root))


def person_profile(spark: SparkSession, root: str) -> DataFrame:
    return sales.person_profile(lines(spark, root), dim_customer(spark, root))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_kpis(lines(spark, root))


def sales_by_seller(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_seller(lines(spark, root), source(spark, root, "sellers"))


def sales_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_customer_state(lines(spark, root), dim_customer(spark, root))


def sales_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_day_type(lines(spark, root))


def monthly_order_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_order_kpis(lines(spark, root))


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return sales.repeat_buyers(lines(spark, root), dim_customer(spark, root))


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_monthly_customers(lines(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_price_quantiles(lines(spark, root), dim_product(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_reconciliation(
        source(spark, root, "order_items"), source(spark, root, "shop_orders"), source(spark, root, "order_payments")
    )


def sales_wide_view(spark: SparkSession, root: str) -> DataFrame:
    """Write the denormalised sales table and return it as stored."""
    wide = sales.sales_wide_view(
        source(spark, root, "order_items"),
        source(spark, root, "shop_orders"),
        dim_product(spark, root),
        dim_customer(spark, root),
        source(spark, root, "sellers"),
    )
    path = write_table(wide, f"{new_work_dir(spark, 'sales_wide_view')}/sales_wide_view")
    return spark.read.parquet(path)
