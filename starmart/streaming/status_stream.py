"""Running histogram of order statuses over the orders stream.

A native streaming aggregation in complete mode: Spark's state store holds one
count per status, and every micro-batch publishes the whole (small) histogram as
a new table version (a new folder per attempt), switched in by an atomic pointer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.parquet import current_run, publish, write_table
from starmart.sources.schemas import RAW_SCHEMAS


def run_status_counts(spark: SparkSession, orders_landing: str, out_root: str, checkpoint: str, max_files_per_trigger: int = 64) -> None:
    """Process every orders file available now, then stop; rerun to resume."""
    counts = (
        spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(orders_landing)
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        version = f"{out_root}/versions/{batch_id:010d}-{uuid.uuid4().hex}"
        write_table(batch, version)
        publish(spark, out_root, version)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def status_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The current histogram, largest count first; empty before the first file has arrived."""
    version = current_run(spark, out_root)
    schema = T.StructType().add("order_status", T.StringType()).add("n_rows", T.LongType())
    stored = spark.createDataFrame([], schema) if version is None else spark.read.schema(schema).parquet(version)
    return stored.select("order_status", F.col("n_rows").cast("bigint").alias("n_rows")).orderBy(
        F.col("n_rows").desc(), F.col("order_status").asc_nulls_last()
    )
