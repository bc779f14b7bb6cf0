"""People over time: recency and value scores, cohorts that come back, and changes of address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.sales import person_profile


def _score(people: DataFrame, measure: str, worse_first: Column, out: str) -> DataFrame:
    """One row per value of ``measure`` with the share of people below it as a score from 1 to 5.

    People are counted per value first, so the running count goes over distinct values, not over people.
    """
    values = people.where(F.col(measure).isNotNull()).groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    below = F.sum("_n").over(Window.orderBy(worse_first).rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_n").over(Window.partitionBy())
    score = 1 + F.floor(5 * F.coalesce(below, F.lit(0)) / total)
    return values.select(measure, score.cast("int").alias(out))


def rfm_scores(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every person's recency, frequency and monetary value, each scored from 1 to 5 (best).

    A score is 1 plus the whole number of fifths of the people whose value is strictly
    worse, so equal values share a score. A missing measure has no score.
    """
    last = lines.groupBy("customer_id").agg(F.max("purchased_at").alias("last"))
    last = last.join(dim_customer.select("customer_id", "person_id"), "customer_id").groupBy("person_id").agg(F.max("last").alias("last"))
    today = lines.agg(F.to_date(F.max("purchased_at")).alias("today"))
    people = person_profile(lines, dim_customer).where("person_id is not null").join(last, "person_id", "left").join(F.broadcast(today))
    people = people.select(
        "person_id",
        F.date_diff("today", F.to_date("last")).cast("int").alias("recency_days"),
        F.col("n_orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    measures = {"recency_days": (F.desc, "r_score"), "frequency": (F.asc, "f_score"), "monetary": (F.asc, "m_score")}
    scored = people
    for measure, (order, score) in measures.items():
        scored = scored.join(_score(people, measure, order(measure), score), measure, "left")
    return scored.select(*people.columns, *(score for _, score in measures.values()))


def retention_cohorts(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many bought in each month from then on."""
    months = lines.where("purchased_at is not null").select(
        "customer_id", (F.year("purchased_at") * 12 + F.month("purchased_at") - 1).alias("month")
    )
    bought = months.distinct().join(dim_customer.select("customer_id", "person_id"), "customer_id").select("person_id", "month").distinct()
    first = bought.groupBy("person_id").agg(F.min("month").alias("cohort"))
    counts = bought.join(first, "person_id").groupBy("cohort", "month").count()
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("count"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        F.col("count").alias("n_persons"),
        (100.0 * F.col("count") / size).alias("pct_of_cohort"),
    )


def person_address_history(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each person's successive postal codes and the period each was in use, as their orders show.

    A new version starts where an order's postal code differs from the one before it.
    """
    dated = orders.where("order_purchase_timestamp is not null").select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
    placed = dated.join(dim_customer, "customer_id")
    in_time = Window.partitionBy("person_id").orderBy("at", "order_id")
    moved = ~F.col("postal_code").eqNullSafe(F.lag("postal_code").over(in_time)) | (F.row_number().over(in_time) == 1)
    version = F.sum(F.col("moved").cast("int")).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    versions = placed.withColumn("moved", moved).withColumn("version", version.cast("int")).groupBy("person_id", "version").agg(
        F.min(F.struct("at", "order_id", "postal_code", "city", "state")).alias("first"), F.count(F.lit(1)).alias("n_orders")
    )
    until = F.lead("first.at").over(Window.partitionBy("person_id").orderBy("version"))
    return versions.select(
        "person_id", "version", "first.postal_code", "first.city", "first.state", F.col("first.at").alias("valid_from"), until.alias("valid_to"), "n_orders"
    )
