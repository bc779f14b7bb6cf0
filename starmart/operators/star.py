"""Star schema: customer, product, seller and time dimensions and the delivered-sales fact.

Keys are the natural string keys of the sources; no surrogate keys are generated.
Every join is an equi-join on one key; NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_parts
from starmart.functions.money import as_money

# Label of products whose category is missing or has no English translation.
FALLBACK_CATEGORY = "sin_categoria"
DELIVERED = "delivered"

# Column order of the survivor rule for repeated customer ids.
CUSTOMER_SURVIVOR_ORDER = ("customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix")

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "purchased_at",
    "price",
    "freight",
    "order_paid",
    "installments",
    "status",
    "line_total",
)


def nulls_last_key(*cols: str) -> F.Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last.

    Each value is preceded by its NULL flag, so ``min`` of this struct picks the row
    that sorts first; strings compare by UTF-8 bytes, that is by code point.
    """
    fields = []
    for c in cols:
        fields.append(F.col(c).isNull().alias(f"{c}__isnull"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per customer id; among repeated ids the row sorting first survives.

    The survivor is chosen with a keyed ``min`` aggregation rather than a window, so
    repeated rows of a hot id are combined map-side before the shuffle and never
    gathered into one task.
    """
    best = customers.groupBy("customer_id").agg(F.min(nulls_last_key(*CUSTOMER_SURVIVOR_ORDER)).alias("k"))
    return best.select(
        "customer_id",
        F.col("k.customer_unique_id").alias("person_id"),
        F.col("k.customer_city").alias("city"),
        F.col("k.customer_state").alias("state"),
        F.col("k.customer_zip_code_prefix").cast("string").alias("postal_code"),
    )


def dim_product(products: DataFrame, category_names: DataFrame, fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Products with the English category; missing or untranslated names get ``fallback``.

    Names match exactly (case and blanks matter). The translation table must be
    unique on its name.
    """
    names = category_names.select(
        F.col("product_category_name").alias("_name"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = products.join(names, products["product_category_name"] == F.col("_name"), "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_english"), F.lit(fallback)).alias("category"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Sellers projected and renamed, one row per source row, values as stored."""
    return sellers.select(
        "seller_id",
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
        F.col("seller_zip_code_prefix").cast("string").alias("postal_code"),
    )


def dim_time(orders: DataFrame) -> DataFrame:
    """One row per distinct non-NULL purchase timestamp of orders of every status."""
    ts = (
        orders.select(F.col("order_purchase_timestamp").alias("ts"))
        .where(F.col("ts").isNotNull())
        .distinct()
    )
    return ts.select("ts", *calendar_parts(F.col("ts")))


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: exact sum of all its payments (copies included) and the largest instalment count."""
    return payments.groupBy("order_id").agg(
        as_money(F.sum("payment_value")).alias("order_paid"),
        F.max("payment_installments").alias("installments"),
    )


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status is exactly ``status``; the filter reaches the Parquet scan."""
    return orders.where(F.col("order_status") == F.lit(status)).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchased_at")
    )


def delivered_lines(items: DataFrame, orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Order lines of delivered orders with the order's customer and purchase time.

    The grain of the sales fact without the payment columns: one row per line,
    copies included. Orders are unique on ``order_id``, so lines never multiply.
    """
    lines = items.select(
        "order_id", "product_id", "seller_id", "price", F.col("freight_value").alias("freight")
    )
    return lines.join(delivered_orders(orders, status), "order_id", "inner")


def fact_sales(items: DataFrame, orders: DataFrame, payments: DataFrame, status: str = DELIVERED) -> DataFrame:
    """The delivered-sales fact: one row per line of a delivered order.

    Payments are rolled up per order before the join, so an order's total repeats
    on each of its lines and never multiplies them. Both joins use ``order_id``,
    so the rollup's shuffle partitioning is reused by the second join.
    """
    lines = delivered_lines(items, orders, status)
    fact = lines.join(payment_rollup(payments), "order_id", "left")
    return fact.select(
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "purchased_at",
        "price",
        "freight",
        "order_paid",
        "installments",
        F.lit(status).alias("status"),
        as_money(F.col("price") + F.col("freight")).alias("line_total"),
    )
