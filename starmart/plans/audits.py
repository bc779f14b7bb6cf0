"""Ingestion and data-quality audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import audit, quality
from starmart.plans.base import source
from starmart.session import new_work_dir
from starmart.sources.catalog import read_sources
from starmart.sources.parquet import write_table
from starmart.sources.schemas import RAW_SOURCES


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.value_counts(source(spark, root, "shop_orders"), "order_status")


def orders_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.null_profile(source(spark, root, "shop_orders"))


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.raw_null_profile(read_sources(spark, root))


def key_uniqueness_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.key_uniqueness_audit(read_sources(spark, root))


def orphan_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.orphan_reference_audit(read_sources(spark, root, [s for s in RAW_SOURCES if s != "geolocation"]))


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    return audit.untranslated_categories(source(spark, root, "products"), source(spark, root, "category_names"))


def run_ingest_audit(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Load the nine sources with declared types and store the three audit reports.

    Writes ``table_profile``, ``order_status_counts`` and ``orders_null_profile``
    below ``out_dir`` and returns the stored table profile. A missing source or
    column fails the load before anything is written.
    """
    catalog = read_sources(spark, root)
    profile = write_table(audit.table_profile(catalog), f"{out_dir}/table_profile")
    write_table(audit.value_counts(catalog["shop_orders"], "order_status"), f"{out_dir}/order_status_counts")
    write_table(audit.null_profile(catalog["shop_orders"]), f"{out_dir}/orders_null_profile")
    return spark.read.parquet(profile)


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return run_ingest_audit(spark, root, new_work_dir(spark, "ingest_audit"))


def run_order_line_quarantine(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Classify order lines once and store accepted and quarantined lines.

    One pass writes both outputs as partitions of one dataset
    (``disposition=accepted`` / ``disposition=quarantined``); returns the
    quarantined lines with their reason.
    """
    classified = quality.classify_order_lines(
        source(spark, root, "order_items"), source(spark, root, "shop_orders"), source(spark, root, "products")
    )
    disposition = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    path = f"{out_dir}/order_lines"
    marked = classified.withColumn("disposition", disposition)
    write_table(marked, path, partition_by=["disposition"])
    stored = spark.read.schema(marked.schema).parquet(path)
    return stored.where(F.col("disposition") == "quarantined").select(*classified.columns)


def order_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return run_order_line_quarantine(spark, root, new_work_dir(spark, "order_line_quarantine"))
