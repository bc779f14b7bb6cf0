"""Queries on people, delivery, reviews and places."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import baskets, customers, deliveries, history, places, segments, service, star
from starmart.operators.sales import customer_profile
from starmart.plans.base import dim_customer, dim_product, lines, source
from starmart.plans.jobs import write_star
from starmart.session import new_work_dir
from starmart.sources.parquet import read_tables, write_table


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_scores(lines(spark, root), dim_customer(spark, root))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.retention_cohorts(lines(spark, root), dim_customer(spark, root))


def person_address_history(spark: SparkSession, root: str) -> DataFrame:
    return customers.person_address_history(source(spark, root, "shop_orders"), dim_customer(spark, root))


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    return service.seller_delivery_performance(source(spark, root, "order_items"), source(spark, root, "shop_orders"))


def review_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    return service.review_score_by_category(source(spark, root, "order_reviews"), lines(spark, root), dim_product(spark, root))


def review_word_scores(spark: SparkSession, root: str) -> DataFrame:
    return service.review_word_scores(source(spark, root, "order_reviews"))


def store_places(spark: SparkSession, root: str, star_dir: str) -> DataFrame:
    """Store the place of every postal prefix as ``dim_place`` beside the star tables in ``star_dir``, and read it back."""
    write_table(service.postal_places(source(spark, root, "geolocation")), f"{star_dir}/dim_place")
    return read_tables(spark, star_dir, ["dim_place"])["dim_place"]


def customer_geo_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema with its places; report which postal prefixes have one."""
    star_dir = new_work_dir(spark, "star")
    write_star(spark, root, star_dir)
    located = store_places(spark, root, star_dir)
    return service.geo_coverage(source(spark, root, "shop_customers"), source(spark, root, "sellers"), located)


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    return service.shipping_lanes(
        source(spark, root, "order_items"),
        source(spark, root, "shop_orders"),
        dim_customer(spark, root),
        star.dim_seller(source(spark, root, "sellers")),
        service.postal_places(source(spark, root, "geolocation")),
    )


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    return service.category_affinity(lines(spark, root), dim_product(spark, root))


def _named_cities(spark: SparkSession, root: str) -> DataFrame:
    """State and city of every customer, seller and geolocation row."""
    columns = {"shop_customers": "customer", "sellers": "seller", "geolocation": "geolocation"}
    named = [source(spark, root, name).select(F.col(f"{p}_state").alias("state"), F.col(f"{p}_city").alias("city")) for name, p in columns.items()]
    return reduce(DataFrame.union, named)


def city_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return service.city_name_cleanup(_named_cities(spark, root))


def misspelt_city_names(spark: SparkSession, root: str) -> DataFrame:
    return service.misspelt_city_names(_named_cities(spark, root))


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return service.return_rate_by_product(source(spark, root, "order_items"), source(spark, root, "shop_orders"), dim_product(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return history.revenue_forecast(lines(spark, root), dim_product(spark, root))


def price_before_sale(spark: SparkSession, root: str) -> DataFrame:
    return history.price_before_sale(lines(spark, root))


def seller_revenue_break(spark: SparkSession, root: str) -> DataFrame:
    return history.seller_revenue_break(lines(spark, root))


def nearest_sellers(spark: SparkSession, root: str) -> DataFrame:
    located = service.postal_places(source(spark, root, "geolocation"))
    return places.nearest_sellers(source(spark, root, "shop_customers"), source(spark, root, "sellers"), located)


def product_bundles(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_bundles(lines(spark, root))


def segment_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Fit the repeatable segments on sales before 2023, save them, and place the customers of 2023 in them."""
    sold = lines(spark, root)
    start = F.to_timestamp_ntz(F.lit("2023-01-01 00:00:00"))
    model = f"{new_work_dir(spark, 'segments')}/model"
    segments.save_model(segments.fit_model(customer_profile(sold.where(F.col("purchased_at") < start))), spark, model)
    return segments.score_with_model(customer_profile(sold.where(F.col("purchased_at") >= start)), spark, model)


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    """Learn from orders bought and delivered before July 2023, save the model, and score all later ones.

    How well the scores fit later outcomes is stored as the table ``quality`` beside the model.
    """
    orders = source(spark, root, "shop_orders")
    cut = F.to_timestamp_ntz(F.lit("2023-07-01 00:00:00"))
    past = orders.where((F.col("order_purchase_timestamp") < cut) & (F.col("order_delivered_customer_date") < cut))
    newer = orders.where(F.col("order_purchase_timestamp") >= cut)
    sources = [source(spark, root, name) for name in ("order_items", "shop_customers", "sellers")]
    work = new_work_dir(spark, "late_risk")
    deliveries.fit_late_risk(deliveries.purchase_features(past, *sources), past, f"{work}/model")
    scored = deliveries.score_late_risk(spark, deliveries.purchase_features(newer, *sources), f"{work}/model")
    share = past.agg(F.avg(deliveries.late_outcome())).first()[0]
    write_table(deliveries.late_risk_quality(scored, newer, share), f"{work}/quality")
    return scored
