"""Shared building blocks of the runnable queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import star
from starmart.sources.catalog import read_source


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source(spark, root, name)


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered order lines (the fact's grain, without payment columns)."""
    return star.delivered_lines(source(spark, root, "order_items"), source(spark, root, "shop_orders"))


def fact(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_sales(
        source(spark, root, "order_items"), source(spark, root, "shop_orders"), source(spark, root, "order_payments")
    )


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_product(source(spark, root, "products"), source(spark, root, "category_names"))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_customer(source(spark, root, "shop_customers"))
