"""Products that are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import reliable


def product_bundles(lines: DataFrame, least_orders: int = 2) -> DataFrame:
    """Sets of two or more products that at least ``least_orders`` orders contain, with exact counts and their lift.

    Frequent-pattern trees count sets of any size without listing an order's pairs. Only what can be
    part of a bundle goes there: products of enough orders, in orders with two or more of them. The
    tree builder holds a list of those products in the driver, so its size is that of the catalogue, not of the sales.
    """
    bought = lines.where("order_id is not null").select("order_id", "product_id").distinct()
    total = bought.agg(F.count_distinct("order_id").alias("total"))
    single = reliable(bought.where("product_id is not null").groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_orders))
    held = bought.join(single.select("product_id"), "product_id")
    baskets = reliable(held.groupBy("order_id").agg(F.collect_set("product_id").alias("items")).where(F.size("items") > 1).select("items"))
    # A share halfway between two counts can't be rounded to the wrong one.
    share = min((least_orders - 0.5) / max(baskets.count(), 1), 1.0)
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.where(F.size("items") > 1)
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_orders"))
    counted = sets.withColumn("product_id", F.explode("items")).join(single, "product_id")
    members = F.array_sort(F.collect_list(F.struct("product_id", "n")))
    joined = counted.groupBy("items", "n_orders").agg(members.alias("members")).join(F.broadcast(total))
    chance = F.aggregate("members", F.lit(1.0), lambda share, member: share * (member["n"] / F.col("total")))
    return joined.select(
        F.array_join("items", ",").alias("product_ids"), F.size("items").alias("n_products"), "n_orders",
        (F.col("n_orders") / F.col("total") / chance).alias("lift"),
    )
