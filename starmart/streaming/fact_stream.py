"""Keep the delivered-sales fact and its reports current over arriving files.

Two streams share their saved progress's rules: Spark's checkpoint says which files were
read, and a micro-batch that comes again after a stop replaces itself. Nothing is
dropped for lateness, and no Python runs in the tasks.

* :func:`run_fact_stream` stores orders, lines and payments as they arrive; the fact is
  joined from them when it is read.
* :func:`run_order_totals_stream` keeps one row of sales figures per order in Spark's state
  store, from which the customer, month and headline reports follow without the lines.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import finish_measures, merge_measures
from starmart.operators import sales
from starmart.operators.star import DELIVERED
from starmart.plans.batches import BatchTables
from starmart.plans.stores import RECEIVED, FactStore
from starmart.sources.parquet import current_run, publish, read_text, write_table
from starmart.sources.schemas import RAW_SCHEMAS


def arrivals(spark: SparkSession, landing: Mapping[str, str], max_files_per_trigger: int = 64) -> DataFrame:
    """One stream of the sources in ``landing`` (name to path), each row tagged with its ``source``."""
    streams = []
    for name, path in landing.items():
        stream = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
        streams.append(stream.select(F.lit(name).alias("source"), *RECEIVED[name]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def run_available(stream: DataFrame, mode: str, apply: Callable[[DataFrame, int, str], None], checkpoint: str) -> None:
    """Give every micro-batch of what has arrived to ``apply``, with its number and the stream's identity; then stop.

    The identity lies in the checkpoint, so it lasts over stops and changes with a new one.
    """
    spark = stream.sparkSession

    def each(batch: DataFrame, number: int) -> None:
        apply(batch, number, json.loads(read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"])

    writer = stream.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_fact_stream(spark: SparkSession, landing: Mapping[str, str], store_root: str, checkpoint: str, max_files_per_trigger: int = 64) -> FactStore:
    """Store every file that has arrived, then stop; run again with the same folders to resume.

    ``landing`` may leave out ``order_payments`` where only the lines are wanted.
    """
    store = FactStore(spark, store_root)

    def apply(batch: DataFrame, number: int, stream: str) -> None:
        batch = batch.persist()
        try:
            store.received.write_from_stream(number, {name: batch.where(F.col("source") == name) for name in landing}, stream)
        finally:
            batch.unpersist()

    run_available(arrivals(spark, landing, max_files_per_trigger), "append", apply, checkpoint)
    return store


ORDER_TOTALS = (
    T.StructType()
    .add("order_id", T.StringType())
    .add("batch", T.LongType())
    .add("customer_id", T.StringType())
    .add("delivered", T.BooleanType())
    .add("purchased_at", T.TimestampNTZType())
    .add("n_lines", T.LongType())
    .add("revenue", T.DecimalType(28, 2))
    .add("n_priced", T.LongType())
)


class OrderTotals:
    """The newest sales figures of each order, as a stream has counted them."""

    def __init__(self, spark: SparkSession, root: str):
        self.received = BatchTables(spark, root, {"totals": ORDER_TOTALS})

    @staticmethod
    def newest(rows: DataFrame) -> DataFrame:
        rest = [c for c in ORDER_TOTALS.names if c != "order_id"]
        return rows.groupBy("order_id").agg(F.max_by(F.struct(*rest), "batch").alias("t")).select("order_id", "t.*")

    def sold(self) -> DataFrame:
        """Delivered orders that have lines."""
        return self.newest(self.received.rows("totals")).where("delivered and n_lines > 0")

    def customer_profile(self) -> DataFrame:
        return self.sold().groupBy("customer_id").agg(*merge_measures()).select("customer_id", *finish_measures())

    def monthly_trend(self) -> DataFrame:
        month = (F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
        trend = self.sold().groupBy(*month).agg(*merge_measures()).select("year", "month", *finish_measures())
        return trend.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())

    def sales_kpis(self) -> DataFrame:
        return sales.kpis_of_orders(self.sold())


def run_order_totals_stream(spark: SparkSession, landing: Mapping[str, str], root: str, checkpoint: str, max_files_per_trigger: int = 64) -> OrderTotals:
    """Count every order and line that has arrived, then stop; run again with the same folders to resume.

    ``landing`` needs only ``shop_orders`` and ``order_items``. A micro-batch writes the
    figures of the orders it touches.
    """
    totals = OrderTotals(spark, root)
    line = F.col("source") == "order_items"
    rows = arrivals(spark, {n: landing[n] for n in ("shop_orders", "order_items")}, max_files_per_trigger)
    # An order has one row, so the maximum of a column is its value.
    counted = rows.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max(F.coalesce(F.col("order_status") == DELIVERED, F.lit(False))).alias("delivered"),
        F.max("order_purchase_timestamp").alias("purchased_at"),
        F.count_if(line).alias("n_lines"),
        F.sum("price").alias("revenue"),
        F.count("price").alias("n_priced"),
    )

    def apply(batch: DataFrame, number: int, stream: str) -> None:
        totals.received.write_from_stream(number, {"totals": batch.withColumn("batch", F.lit(number).cast("long"))}, stream)

    run_available(counted, "update", apply, checkpoint)
    return totals


def publish_report(report: DataFrame, root: str) -> DataFrame:
    """Store ``report`` as the current version below ``root``; returns it as stored."""
    version = f"{root}/versions/{uuid.uuid4().hex}"
    write_table(report, version)
    publish(report.sparkSession, root, version)
    return published_report(report.sparkSession, root)


def published_report(spark: SparkSession, root: str) -> DataFrame:
    """The current stored version of a report."""
    version = current_run(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published report below {root}")
    return spark.read.parquet(version)
