"""Chance that an order arrives late, learnt from past deliveries."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.star import DELIVERED, dim_customer
from starmart.sources.parquet import exists

#: The chance bends at these numbers of promised days; beyond the last it stays level.
BENDS = (0, 10, 20, 30, 40, 60)
#: A promise longer than this is a wrong purchase time, not a promise.
LONGEST_PROMISE = 365


def late_outcome() -> Column:
    """1 for an order delivered on a later day than estimated, 0 for one in time, NULL for one without an outcome."""
    delivered, estimated = (F.col(f"order_{c}_date").cast("date") for c in ("delivered_customer", "estimated_delivery"))
    return F.when(F.col("order_status") == DELIVERED, (delivered > estimated).cast("double"))


def purchase_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """What is known of every order when it is bought: promised days, number of lines and the route.

    The route starts at the first seller by id. An order without lines or with an unknown
    customer lacks these features and is judged by the others.
    """
    days = F.datediff("order_estimated_delivery_date", "order_purchase_timestamp")
    days = F.when(days.between(0, LONGEST_PROMISE), days)
    steps = [F.least(F.greatest(days - a, F.lit(0)), F.lit(b - a)) / 10 for a, b in zip(BENDS, BENDS[1:])]
    bought = orders.select(
        "order_id", "customer_id", days.isNull().cast("double").alias("no_promise"),
        *(F.coalesce(step, F.lit(0.0)).alias(f"promise_{a}") for a, step in zip(BENDS, steps)),
    )
    baskets = items.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"), F.least(F.count(F.lit(1)), F.lit(10)).cast("double").alias("n_lines"))
    routed = bought.join(baskets, "order_id", "left").join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    routed = routed.join(dim_customer(customers).select("customer_id", F.col("state").alias("customer_state")), "customer_id", "left")
    missing = {"n_lines": 0.0, "seller_state": "", "customer_state": ""}
    same_state = (F.col("seller_state") == F.col("customer_state")).cast("double")
    return routed.fillna(missing).withColumn("same_state", same_state).drop("customer_id", "seller_id")


def fit_late_risk(features: DataFrame, orders: DataFrame, path: str) -> None:
    """Learn from the given orders that have an outcome, and store the model at ``path``; without any, none is stored."""
    known = orders.select("order_id", late_outcome().alias("late")).where(F.col("late").isNotNull())
    learnt = features.join(known, "order_id")
    if learnt.isEmpty():
        return
    names = [c for c in features.columns if c != "order_id"]
    # States are hashed, so new ones need no new model and the number of features is fixed.
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=1024)
    curve = LogisticRegression(labelCol="late", family="binomial", regParam=0.002)
    Pipeline(stages=[hasher, curve]).fit(learnt).write().overwrite().save(path)


def score_late_risk(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """``order_id`` and ``late_risk`` of each order by the model stored at ``path``; NULL where none was stored."""
    if not exists(spark, path):
        return features.select("order_id", F.lit(None).cast("double").alias("late_risk"))
    scored = PipelineModel.load(path).transform(features)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_risk"))


def late_risk_quality(scored: DataFrame, orders: DataFrame, learnt_share: float | None) -> DataFrame:
    """One row: scored orders with an outcome, their mean squared error, and that of giving all of them ``learnt_share``."""
    known = scored.join(orders.select("order_id", late_outcome().alias("late")), "order_id").where(F.col("late").isNotNull())
    errors = {"error": F.col("late_risk"), "error_of_share": F.lit(learnt_share).cast("double")}
    return known.agg(F.count(F.lit(1)).alias("n_orders"), *(F.avg((guess - F.col("late")) ** 2).alias(name) for name, guess in errors.items()))
