"""Successive extracts of orders, and the stored fact that follows them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import catalog
from starmart.operators.changes import compare_extracts
from starmart.operators.star import fact_sales
from starmart.plans.order_changes import apply_order_changes
from starmart.plans.star_tables import read_fact_partitioned, write_fact_partitioned


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_differences_of_extracts(spark):
    earlier = spark.createDataFrame([("same", None, 1), ("gone", "x", 1), ("null", "x", 1), ("case", "x", 1)], "id string, a string, b int")
    later = spark.createDataFrame([("same", None, 1), ("null", None, 1), ("case", "X", 1), ("blank", None, None)], "id string, a string, b int")
    assert {r["id"]: r["change"] for r in compare_extracts(earlier, later, "id").collect()} == {
        "gone": "removed", "null": "changed", "case": "changed", "blank": "added",
    }
    assert compare_extracts(later, later.orderBy("id"), "id").count() == 0


@pytest.mark.parametrize("change", ["status", "removed month", "moved", "nothing", "all removed", "no purchase time"])
def test_fact_follows_the_orders(spark, tmp_dir, change):
    cat = catalog(spark)
    items, orders, payments = (cat[n] for n in ("order_items", "shop_orders", "order_payments"))
    bought = F.col("order_purchase_timestamp")
    delivered = orders.where("order_status = 'delivered'").orderBy("order_id").first()
    chosen = F.col("order_id") == delivered["order_id"]
    month = F.date_trunc("month", F.lit(delivered["order_purchase_timestamp"]))
    later = {
        "status": orders.withColumn("order_status", F.when(chosen, "canceled").otherwise("delivered")),
        "removed month": orders.where(F.date_trunc("month", bought) != month),
        "moved": orders.withColumn("order_purchase_timestamp", F.when(chosen, F.lit(dt.datetime(2030, 5, 1)).cast("timestamp_ntz")).otherwise(bought)),
        "nothing": orders.orderBy(F.desc("order_id")),
        "all removed": orders.where("false"),
        "no purchase time": orders.withColumn("order_purchase_timestamp", F.when(~chosen, bought)),
    }[change]
    path = f"{tmp_dir}/fact"
    write_fact_partitioned(fact_sales(items, orders, payments), path)
    for before, after in ((orders, later), (orders, later), (later, orders)):
        changes = apply_order_changes(spark, before, after, items, payments, path)
        assert (changes.count() == 0) == (change == "nothing")
        assert as_set(read_fact_partitioned(spark, path)) == as_set(fact_sales(items, after, payments))
