"""Keep the stored fact right when orders come as successive full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.operators.changes import compare_extracts
from starmart.plans.star_tables import replace_fact_months, with_purchase_month
from starmart.session import reliable


def apply_order_changes(spark: SparkSession, earlier: DataFrame, later: DataFrame, items: DataFrame, payments: DataFrame, path: str) -> DataFrame:
    """Bring the fact at ``path`` from the ``earlier`` extract of orders to the ``later`` one, and return what changed.

    The fact is stored by purchase month. Only months in which a delivered order came, went or
    changed are built again, from the sources, so an update may be repeated. Returned are
    ``order_id``, ``change`` (added, removed or changed), ``old_status`` and ``new_status``.
    """
    status, bought = "order_status", "order_purchase_timestamp"
    columns = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in (status, bought)]
    changes = reliable(compare_extracts(earlier, later, "order_id").select("order_id", "change", *columns))
    sides = [changes.select(F.col(f"{side}_{status}").alias("status"), F.col(f"{side}_{bought}").alias("ts")) for side in ("old", "new")]
    touched = with_purchase_month(sides[0].union(sides[1]).where(F.col("status") == star.DELIVERED), "ts").select("year", "month").distinct()
    months = [(r["year"], r["month"]) for r in touched.collect()]
    if months:
        wanted = spark.createDataFrame(months, "y int, m int")
        orders = with_purchase_month(later, bought)
        same = F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m"))
        fact = star.fact_sales(items, orders.join(wanted, same, "left_semi"), payments)
        replace_fact_months(reliable(with_purchase_month(fact)), months, path)
    return changes.select("order_id", "change", F.col(f"old_{status}").alias("old_status"), F.col(f"new_{status}").alias("new_status"))
