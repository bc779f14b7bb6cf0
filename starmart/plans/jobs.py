"""End-to-end jobs that store their outputs: star build, report exports, mining reports
and the full refresh.

Stored tables go below an output folder given by the caller. The full refresh
writes each run into a folder of its own and publishes it with an atomic pointer
(see :mod:`starmart.sources.parquet`), so readers see exactly one complete run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import audit, sales, segments, star
from starmart.plans.segmentation import MEASURES, measured_points
from starmart.session import new_work_dir
from starmart.sources.catalog import read_sources
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.parquet import current_run, new_run, publish, read_tables, write_table, write_tables

STAR_TABLES = ("dim_customer", "dim_product", "dim_seller", "dim_time", "fact_sales")
STAR_INPUTS = ("shop_orders", "order_items", "order_payments", "shop_customers", "products", "sellers", "category_names")


def build_star(catalog: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four dimensions and the fact, as lazy DataFrames."""
    return {
        "dim_customer": star.dim_customer(catalog["shop_customers"]),
        "dim_product": star.dim_product(catalog["products"], catalog["category_names"]),
        "dim_seller": star.dim_seller(catalog["sellers"]),
        "dim_time": star.dim_time(catalog["shop_orders"]),
        "fact_sales": star.fact_sales(catalog["order_items"], catalog["shop_orders"], catalog["order_payments"]),
    }


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """``(name, n_rows)`` for each table, counted from what is stored."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(n).alias(name_col), "n_rows")
        for n, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_star(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Build the star schema from the raw sources below ``root`` and overwrite it in ``out_dir``."""
    return write_tables(build_star(read_sources(spark, root, STAR_INPUTS)), out_dir, mode="overwrite")


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the star schema, report its row counts as stored."""
    out_dir = new_work_dir(spark, "star")
    write_star(spark, root, out_dir)
    return row_counts(read_tables(spark, out_dir, STAR_TABLES))


def star_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every stored sale with what the dimensions say about it; NULL where a dimension has no row for it."""
    fact = tables["fact_sales"].select("order_id", "customer_id", "product_id", "seller_id", "purchased_at", "price", "order_paid", "installments")
    customers = tables["dim_customer"].select("customer_id", "person_id", F.col("postal_code").alias("customer_postal_code"))
    sellers = tables["dim_seller"].select("seller_id", F.col("postal_code").alias("seller_postal_code"))
    times = tables["dim_time"].select(F.col("ts").alias("purchased_at"), "day_type")
    joined = fact.join(customers, "customer_id", "left").join(tables["dim_product"].select("product_id", "category"), "product_id", "left")
    joined = joined.join(sellers, "seller_id", "left").join(times, "purchased_at", "left")
    return joined.select(
        "order_id", "product_id", "purchased_at", "price", "order_paid", "installments",
        "person_id", "customer_postal_code", "category", "seller_postal_code", "day_type",
    )


def star_from_csv(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Build the star schema from the CSV files that the manifest in ``raw_dir`` names, and read it back joined.

    All five tables in ``out_dir`` are replaced, and so is ``row_counts``, which reports their
    sizes. A missing file or column fails the job before anything is written.
    """
    write_star(spark, raw_dir, out_dir)
    stored = read_tables(spark, out_dir, STAR_TABLES)
    write_table(row_counts(stored), f"{out_dir}/row_counts")
    return star_lines(stored)


# ---- report exports


def export_report(df: DataFrame, path: str, single_file: bool = False) -> T.StructType:
    """Write a report as a headered CSV folder (replacing earlier files); returns its schema."""
    write_csv(df, path, single_file=single_file, mode="overwrite")
    return df.schema


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A report as written; no report column holds line breaks, so large files are read in pieces."""
    return read_csv(spark, path, schema)


def _repeatable_segment_rows(lines: DataFrame) -> DataFrame:
    assigned, _ = segments.kmeans_repeatable(measured_points(sales.customer_profile(lines)))
    return assigned.select("customer_id", *MEASURES, "segment")


def export_reports(spark: SparkSession, root: str, out_dir: str) -> dict[str, tuple[str, T.StructType]]:
    """Export top categories, the monthly trend and the repeatable segments as CSV folders.

    The two small reports are written as one ordered file each; the segment rows,
    which grow with the customer base, are written by every task in parallel.
    """
    catalog = read_sources(spark, root, ("shop_orders", "order_items", "products", "category_names"))
    lines = star.delivered_lines(catalog["order_items"], catalog["shop_orders"])
    dim_product = star.dim_product(catalog["products"], catalog["category_names"])
    reports = {
        "top_categories": (sales.top_categories(lines, dim_product), True),
        "monthly_trend": (sales.monthly_trend(lines), True),
        "segments": (_repeatable_segment_rows(lines), False),
    }
    return {
        name: (f"{out_dir}/{name}", export_report(df, f"{out_dir}/{name}", single_file=single))
        for name, (df, single) in reports.items()
    }


def report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the reports and count the data rows read back."""
    out_dir = new_work_dir(spark, "report_csv")
    written = export_reports(spark, root, out_dir)
    back = {name: read_report(spark, path, schema) for name, (path, schema) in written.items()}
    return row_counts(back, "report_name")


# ---- mining reports from the stored star schema


def run_mining_reports(spark: SparkSession, star_dir: str, out_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Reports and segmentation from the stored star tables, exported as CSV.

    Writes ``top_categories``, ``monthly_trend``, ``segments`` (MLlib k-means with
    ``k`` and ``seed`` on the standardised profile, refined to a fixed point),
    ``segment_summary`` and ``silhouette`` (mean, squared Euclidean distance) below
    ``out_dir``; returns the segment rows as read back from their CSV folder.
    """
    stored = read_tables(spark, star_dir, ("fact_sales", "dim_product"))
    fact, dim_product = stored["fact_sales"], stored["dim_product"]
    export_report(sales.top_categories(fact, dim_product), f"{out_dir}/top_categories", single_file=True)
    export_report(sales.monthly_trend(fact), f"{out_dir}/monthly_trend", single_file=True)
    assigned, _ = segments.kmeans_mllib(measured_points(sales.customer_profile(fact)), k=k, seed=seed)
    seg_rows = assigned.select("customer_id", *MEASURES, "segment")
    seg_path = f"{out_dir}/segments"
    schema = export_report(seg_rows, seg_path)
    segment_rows = read_report(spark, seg_path, schema)
    export_report(segments.segment_summary(segment_rows), f"{out_dir}/segment_summary", single_file=True)
    quality = segments.silhouette(assigned).agg(F.avg("silhouette").alias("mean_silhouette"))
    export_report(quality, f"{out_dir}/silhouette", single_file=True)
    return segment_rows


def mining_reports(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "mining")
    write_star(spark, root, f"{work}/star")
    return run_mining_reports(spark, f"{work}/star", f"{work}/reports")


# ---- full refresh


REFRESH_OUTPUTS = STAR_TABLES + ("top_categories", "monthly_trend")


def _step_audit(spark: SparkSession, root: str, run_dir: str) -> None:
    catalog = read_sources(spark, root)
    write_table(audit.table_profile(catalog), f"{run_dir}/audit/table_profile")
    write_table(audit.value_counts(catalog["shop_orders"], "order_status"), f"{run_dir}/audit/order_status_counts")
    write_table(audit.null_profile(catalog["shop_orders"]), f"{run_dir}/audit/orders_null_profile")


def _step_star(spark: SparkSession, root: str, run_dir: str) -> None:
    write_star(spark, root, f"{run_dir}/star")


def _step_reports(spark: SparkSession, root: str, run_dir: str) -> None:
    stored = read_tables(spark, f"{run_dir}/star", ("fact_sales", "dim_product"))
    export_report(sales.top_categories(stored["fact_sales"], stored["dim_product"]), f"{run_dir}/reports/top_categories", True)
    export_report(sales.monthly_trend(stored["fact_sales"]), f"{run_dir}/reports/monthly_trend", True)


REFRESH_STEPS: tuple[tuple[str, Callable[[SparkSession, str, str], None]], ...] = (
    ("audit", _step_audit),
    ("star", _step_star),
    ("reports", _step_reports),
)


def refresh(spark: SparkSession, root: str, out_root: str, steps: Sequence = REFRESH_STEPS) -> str:
    """Run audit, star build and reports into a new run folder, then publish it.

    A run that stops part-way is never published: the previous run stays current
    and readers never see partial, duplicated or mixed outputs. Returns the run folder.
    """
    run_dir = new_run(out_root)
    for _, step in steps:
        step(spark, root, run_dir)
    publish(spark, out_root, run_dir)
    return run_dir


def published_outputs(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The outputs of the current run of ``out_root``."""
    run_dir = current_run(spark, out_root)
    if run_dir is None:
        raise FileNotFoundError(f"no published run below {out_root}")
    tables = read_tables(spark, f"{run_dir}/star", STAR_TABLES)
    tables["top_categories"] = read_report(spark, f"{run_dir}/reports/top_categories", TOP_CATEGORIES_SCHEMA)
    tables["monthly_trend"] = read_report(spark, f"{run_dir}/reports/monthly_trend", MONTHLY_TREND_SCHEMA)
    return tables


MONEY = T.DecimalType(18, 2)
TOP_CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("avg_price", MONEY),
    ]
)
MONTHLY_TREND_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("avg_price", MONEY),
    ]
)


def full_refresh_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Refresh end to end; report row counts of the published outputs.

    A rerun, after a stop at any point, leaves the same outputs.
    """
    out_root = new_work_dir(spark, "refresh")
    refresh(spark, root, out_root)
    outputs = published_outputs(spark, out_root)
    return row_counts({name: outputs[name] for name in REFRESH_OUTPUTS})
