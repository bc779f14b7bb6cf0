"""Star-schema queries: the four dimensions, the payment rollup and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.plans.base import fact, source
from starmart.session import new_work_dir
from starmart.sources.parquet import write_table


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_customer(source(spark, root, "shop_customers"))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_product(source(spark, root, "products"), source(spark, root, "category_names"))


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_seller(source(spark, root, "sellers"))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_time(source(spark, root, "shop_orders"))


def payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return star.payment_rollup(source(spark, root, "order_payments"))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return fact(spark, root)


def with_purchase_month(rows: DataFrame, ts: str = "purchased_at") -> DataFrame:
    """The rows with ``year`` and ``month`` of ``ts``, by which the fact is partitioned."""
    return rows.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def _write_months(keyed: DataFrame, path: str, replace: str) -> None:
    (
        keyed.repartitionByRange("year", "month", F.xxhash64(*star.FACT_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .partitionBy("year", "month")
        .parquet(path)
    )


def write_fact_partitioned(fact_df: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by purchase year and month; returns rows per partition.

    Rows are range-partitioned on (year, month, hash of the whole line) before the
    write: a large month is split over several tasks while small months share one,
    so no task receives a whole month (or a whole hot order), each partition gets
    few files, and a retried task sees the same rows.
    ``overwrite`` replaces every partition of an earlier run (static overwrite
    mode). Lines without a purchase time go to the default NULL partition.
    """
    keyed = with_purchase_month(fact_df)
    _write_months(keyed, path, "static")
    stored = fact_df.sparkSession.read.schema(keyed.schema).parquet(path)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "n_rows"
    )


def replace_fact_months(keyed: DataFrame, months: list[tuple[int | None, int | None]], path: str) -> None:
    """Replace the given (year, month) partitions of the stored fact by ``keyed``, which holds rows of these months alone.

    Other months stay as they are. ``keyed`` is read twice, so it should be stored. A repeated
    call leaves the same table, also after one that stopped part-way.
    """
    filled = {(r["year"], r["month"]) for r in keyed.select("year", "month").distinct().collect()}
    if filled:
        _write_months(keyed, path, "dynamic")
    # Spark replaces only partitions that get rows, so the others are emptied one by one.
    nothing = keyed.where("false").select(*star.FACT_COLUMNS)
    for month in set(months) - filled:
        year, month = ("__HIVE_DEFAULT_PARTITION__" if part is None else part for part in month)
        write_table(nothing, f"{path}/year={year}/month={month}")


def read_fact_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its original columns; filters on year and month prune partitions."""
    return spark.read.parquet(path).select(*star.FACT_COLUMNS)


def fact_sales_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact partitioned by purchase month, report its partitions as stored."""
    path = f"{new_work_dir(spark, 'fact_partitioned')}/fact_sales"
    return write_fact_partitioned(fact(spark, root), path)
