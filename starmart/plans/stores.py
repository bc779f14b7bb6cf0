"""Stored star tables that take up newly arrived rows.

A merge writes the arrived rows alone, so it costs what the batch costs. The tables
follow from all rows received when they are read: lines, orders and payments may arrive
in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.plans.batches import BatchTables, project
from starmart.sources.parquet import write_table
from starmart.sources.schemas import RAW_SCHEMAS

RECEIVED = {
    "shop_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("order_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_value", "payment_installments"),
}


class FactStore:
    """The delivered-sales fact, always equal to the fact over every batch received so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.received = BatchTables(spark, f"{self.root}/received", {n: project(RAW_SCHEMAS[n], cols) for n, cols in RECEIVED.items()})

    def merge(self, batch_id, orders: DataFrame, items: DataFrame, payments: DataFrame | None = None) -> None:
        """Take up one batch; a batch with the same id is replaced."""
        arrived = {"shop_orders": orders, "order_items": items, "order_payments": payments}
        self.received.write(batch_id, {name: rows for name, rows in arrived.items() if rows is not None})

    def lines(self) -> DataFrame:
        """Delivered lines, without payment columns."""
        return star.delivered_lines(self.received.rows("order_items"), self.received.rows("shop_orders"))

    def read(self) -> DataFrame:
        """The fact over everything received so far."""
        return star.fact_sales(*(self.received.rows(n) for n in ("order_items", "shop_orders", "order_payments")))

    def write_fact(self, path: str) -> DataFrame:
        """Store the present fact as a plain Parquet table, in place of an earlier one; returns it as stored."""
        fact = self.read()
        write_table(fact, path)
        return self.spark.read.schema(fact.schema).parquet(path)


class CustomerDimensionStore:
    """The customer dimension, always equal to ``dim_customer`` over every batch received.

    The row that survives for an id is a minimum over its rows, so each batch is reduced to
    its own survivors before it is written, and the survivors are reduced again when read.
    """

    def __init__(self, spark: SparkSession, root: str):
        columns = ("customer_id", *star.CUSTOMER_SURVIVOR_ORDER)
        self.received = BatchTables(spark, root, {"survivors": project(RAW_SCHEMAS["shop_customers"], columns)})

    def read(self) -> DataFrame:
        return star.dim_customer(self.received.rows("survivors"))

    def merge(self, batch_id, customers: DataFrame) -> None:
        """Take up one batch of customer rows; a batch with the same id is replaced."""
        names = {"person_id": "customer_unique_id", "city": "customer_city", "state": "customer_state", "postal_code": "customer_zip_code_prefix"}
        survivors = star.dim_customer(customers).select("customer_id", *(F.col(c).alias(name) for c, name in names.items()))
        self.received.write(batch_id, {"survivors": survivors})
