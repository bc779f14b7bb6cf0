"""Gapless row numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def gapless_ranks(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """``df`` with each row's number from 0 within its ``group`` in ``out``, by ``order``.

    The rows are sorted over all tasks, each task numbers its own, and one row per task
    and group says how many rows came before. Rows that tie in ``order`` take
    neighbouring numbers.
    """
    ordered = df.sort(F.col(group).asc_nulls_first(), *order)
    placed = stored(ordered.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ranks")
    runs = placed.groupBy(F.col("_part").alias("_run"), F.col(group).alias("_group")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    joined = placed.join(runs, (F.col("_part") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*df.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias(out))
