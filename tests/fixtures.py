"""Small invented marketplace tables with the awkward cases the operators must handle.

All rows are made up for the tests: a cancelled order, a NULL purchase time, an
itemless order, identical lines, an unknown product, NULL freight, a half-cent
mean, an orphan line, a split payment, an unpaid order, a repeated customer id,
one person with two ids, a leading-zero postal code and an untranslated category.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.sources.schemas import RAW_SCHEMAS


def ts(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


def money(text: str | None):
    return Decimal(text) if text is not None else None


ORDERS = [
    ("o1", "c1", "delivered", ts("2018-01-06 10:00:00")),
    ("o2", "c2", "delivered", ts("2018-01-06 17:30:00")),
    ("o3", "c3", "canceled", ts("2018-02-04 12:00:00")),
    ("o4", "c3", "delivered", ts("2018-03-05 08:00:00")),
    ("o5", "c4", "delivered", None),
    ("o6", "c4", "delivered", ts("2018-01-06 10:00:00")),
    ("o7", "c9", "Delivered", ts("2018-03-05 09:00:00")),
]
ITEMS = [
    ("o1", 1, "p1", "s1", "10.00", "1.00"),
    ("o1", 1, "p1", "s1", "10.00", "1.00"),
    ("o1", 2, "p2", "s2", "5.00", "0.50"),
    ("o2", 1, "p3", "s1", "20.01", "2.00"),
    ("o3", 1, "p1", "s1", "99.00", "9.00"),
    ("o4", 1, "p9", "s2", "7.00", None),
    ("o5", 1, "p1", "s1", "1.00", "0.00"),
    ("o5", 2, "p1", "s1", "1.01", "0.00"),
    ("o9", 1, "p1", "s1", "50.00", "5.00"),
    ("o7", 1, "p1", "s1", "3.00", "0.30"),
]
PAYMENTS = [
    ("o1", 1, "credit_card", 3, "20.00"),
    ("o1", 2, "voucher", 1, "7.50"),
    ("o2", 1, "credit_card", 1, "22.01"),
    ("o3", 1, "bank_slip", 2, "108.00"),
    ("o5", 1, "credit_card", 1, "2.01"),
]
CUSTOMERS = [
    ("c1", "u1", "01037", "beta", "AA"),
    ("c1", "u1", "01037", "alpha", "AA"),
    ("c2", "u1", "01037", "alpha", "AA"),
    ("c3", "u2", "20000", "gamma", "BB"),
    ("c4", "u3", "30000", "delta", "BB"),
]
PRODUCTS = [
    ("p1", "juguetes", 100, 10, 5, 5),
    ("p2", None, 200, 20, 5, 5),
    ("p3", "rara", None, None, None, None),
]
CATEGORY_NAMES = [("juguetes", "toys")]
SELLERS = [("s1", "01037", "alpha", "AA"), ("s2", "20000", "gamma", "BB")]


def _frame(spark, name, rows, columns):
    schema = RAW_SCHEMAS[name]
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def catalog(spark):
    """The invented tables as a name → DataFrame catalog with the declared schemas."""
    items = [(o, i, p, s, money(pr), money(fr)) for o, i, p, s, pr, fr in ITEMS]
    payments = [(o, q, t, n, money(v)) for o, q, t, n, v in PAYMENTS]
    return {
        "shop_orders": _frame(
            spark, "shop_orders", ORDERS, ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
        ),
        "order_items": _frame(
            spark, "order_items", items, ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
        ),
        "order_payments": _frame(
            spark,
            "order_payments",
            payments,
            ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
        ),
        "shop_customers": _frame(
            spark,
            "shop_customers",
            CUSTOMERS,
            ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
        ),
        "products": _frame(
            spark,
            "products",
            PRODUCTS,
            ["product_id", "product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
        ),
        "category_names": _frame(
            spark, "category_names", CATEGORY_NAMES, ["product_category_name", "product_category_name_english"]
        ),
        "sellers": _frame(spark, "sellers", SELLERS, ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]),
    }
