"""The chance of a late delivery: quality on later orders, and what may not affect it."""

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from starmart.operators import deliveries
from starmart.plans import insights
from starmart.plans.base import source


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_beats_the_share_of_late_orders(spark, scale):
    root = data_dir(scale)
    orders = source(spark, root, "shop_orders")
    newer, past = (orders.where(f"order_purchase_timestamp {sign} timestamp_ntz'2023-07-01'") for sign in (">=", "<"))
    scored = insights.late_delivery_risk(spark, root)
    share = past.where("order_delivered_customer_date < timestamp_ntz'2023-07-01'").agg(F.avg(deliveries.late_outcome())).first()[0]
    quality = deliveries.late_risk_quality(scored, newer, share).first()
    assert scored.count() == newer.count() and scored.where("late_risk between 0 and 1").count() == newer.count()
    assert quality["n_orders"] >= 400 and quality["error"] <= 0.75 * quality["error_of_share"]


def test_later_events_and_repeated_scoring(spark, tmp_dir):
    root = data_dir("sf0.001")
    orders = source(spark, root, "shop_orders")
    others = [source(spark, root, name) for name in ("order_items", "shop_customers", "sellers")]
    features = deliveries.purchase_features(orders, *others)
    deliveries.fit_late_risk(features, orders, f"{tmp_dir}/model")
    unknown = orders.withColumns({c: F.lit(None).cast(orders.schema[c].dataType) for c in orders.columns if c.startswith(("order_status", "order_approved", "order_delivered"))})
    rows = [sorted(map(tuple, deliveries.score_late_risk(spark, f, f"{tmp_dir}/model").collect())) for f in (features, features, deliveries.purchase_features(unknown, *others))]
    assert rows[0] == rows[1] == rows[2]


@pytest.mark.parametrize("outcome", ["none", "in time", "late"])
def test_one_outcome_or_none(spark, tmp_dir, outcome):
    root = data_dir("sf0.001")
    orders = source(spark, root, "shop_orders")
    learnt = orders.where({"none": F.lit(False), "in time": deliveries.late_outcome() == 0, "late": deliveries.late_outcome() == 1}[outcome])
    features = deliveries.purchase_features(orders, *(source(spark, root, name) for name in ("order_items", "shop_customers", "sellers")))
    deliveries.fit_late_risk(features, learnt, f"{tmp_dir}/model")
    risks = {r["late_risk"] for r in deliveries.score_late_risk(spark, features, f"{tmp_dir}/model").collect()}
    assert risks == {None} if outcome == "none" else all(abs(risk - (outcome == "late")) < 0.01 for risk in risks)
