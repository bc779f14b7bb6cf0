"""Validation of order lines before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_ORDER = "unknown_order"
UNKNOWN_PRODUCT = "unknown_product"
MISSING_PRICE = "missing_price"


def classify_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with a ``reason``: the first check it fails, or NULL when it passes.

    Checks, in order: its order exists, its product exists, it has a price. Keys
    match only when exactly equal. Order and product ids are unique in their sources, so a
    line meets one parent at most, and adaptive execution can split the lines of a hot product.
    """
    known_orders = orders.select(F.col("order_id").alias("__o"))
    known_products = products.select(F.col("product_id").alias("__p"))
    flagged = items.join(known_orders, items["order_id"] == F.col("__o"), "left").join(
        known_products, items["product_id"] == F.col("__p"), "left"
    )
    reason = (
        F.when(F.col("__o").isNull(), F.lit(UNKNOWN_ORDER))
        .when(F.col("__p").isNull(), F.lit(UNKNOWN_PRODUCT))
        .when(F.col("price").isNull(), F.lit(MISSING_PRICE))
    )
    return flagged.select(*[items[c] for c in items.columns], reason.alias("reason"))

