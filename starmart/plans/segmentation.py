"""Customer segmentation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import sales, segments
from starmart.plans.base import dim_customer, lines
from starmart.session import new_work_dir, reliable
from starmart.sources.parquet import read_tables, write_table


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_profile(lines(spark, root))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return segments.feature_vectors(_profile(spark, root))


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    return segments.scaled_features(segments.feature_vectors(_profile(spark, root)))


MEASURES = ("n_lines", "revenue", "avg_price")


def measured_points(profile: DataFrame, key: str = "customer_id") -> DataFrame:
    """Scaled points that carry the unscaled measures along; the profile is computed once."""
    return segments.scaled_features(segments.feature_vectors(reliable(profile), key, MEASURES), key, MEASURES)


def repeatable_segments(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """Customer points and measures with their repeatable segment, and the final centres."""
    return segments.kmeans_repeatable(measured_points(_profile(spark, root)))


def seeded_segments(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """Customer points and measures with their MLlib (k = 3, seed 42) segment, and the centres."""
    return segments.kmeans_mllib(measured_points(_profile(spark, root)))


def kmeans_repeatable(spark: SparkSession, root: str) -> DataFrame:
    assigned, centres = repeatable_segments(spark, root)
    return segments.with_centres(assigned, centres).select("customer_id", "segment", *segments.CENTRE)


def kmeans_centers(spark: SparkSession, root: str) -> DataFrame:
    assigned, _ = seeded_segments(spark, root)
    return segments.kmeans_centres(assigned)


def segment_assignments(spark: SparkSession, root: str) -> DataFrame:
    assigned, _ = seeded_segments(spark, root)
    return assigned.select("customer_id", *MEASURES, "segment")


def kmeans_seeded_reproduction(spark: SparkSession, root: str) -> DataFrame:
    """MLlib k-means (k = 3, seed 42) on a deterministic layout of the scaled points.

    Returns each customer's segment with the model's centre of that segment.
    """
    assigned, centres = seeded_segments(spark, root)
    return segments.with_centres(assigned, centres).select("customer_id", "segment", *segments.CENTRE)


def store_silhouette(assigned: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Store the silhouette of every customer and their mean as tables; returns both as stored."""
    scored = segments.silhouette(assigned).select("customer_id", "segment", "silhouette")
    write_table(scored, f"{out_dir}/silhouette")
    stored = read_tables(scored.sparkSession, out_dir, ["silhouette"])["silhouette"]
    write_table(stored.agg(F.avg("silhouette").alias("mean_silhouette")), f"{out_dir}/mean_silhouette")
    return read_tables(scored.sparkSession, out_dir, ["silhouette", "mean_silhouette"])


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's silhouette; their mean is stored beside them, as ``mean_silhouette``."""
    assigned, _ = repeatable_segments(spark, root)
    out_dir = new_work_dir(spark, "silhouette")
    return store_silhouette(assigned, out_dir)["silhouette"]


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    assigned, _ = repeatable_segments(spark, root)
    return segments.segment_summary(assigned)


def segment_share(spark: SparkSession, root: str) -> DataFrame:
    assigned, _ = repeatable_segments(spark, root)
    return segments.segment_share(assigned)


def segment_labels(spark: SparkSession, root: str) -> DataFrame:
    assigned, _ = repeatable_segments(spark, root)
    return segments.segment_labels(assigned)


def segment_state_mix(spark: SparkSession, root: str) -> DataFrame:
    assigned, _ = repeatable_segments(spark, root)
    return segments.segment_state_mix(assigned, dim_customer(spark, root))


def person_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """The repeatable segmentation applied to people instead of customer ids."""
    people = sales.person_profile(lines(spark, root), dim_customer(spark, root)).where(F.col("person_id").isNotNull())
    assigned, _ = segments.kmeans_repeatable(measured_points(people, "person_id"))
    labels = segments.segment_labels(assigned)
    return assigned.select("person_id", "segment").join(labels, "segment", "left").select(
        "person_id", F.col("segment").cast("int").alias("segment"), "label"
    )
