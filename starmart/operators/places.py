"""Places near each other, found through a grid over the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.service import distance_km

#: Grid levels. The cells of level 0 are 2**-13 earth radii wide (0.8 km); each next level doubles that, and one cell of the last holds the globe.
LEVELS = 16


def _cells(level: Column) -> list[Column]:
    """The cell of a place at a level, in three dimensions: neither poles nor the date line are special there."""
    lat, lng = F.radians("lat"), F.radians("lng")
    width = F.pow(F.lit(2.0), level - 13)
    axes = F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)
    return [F.floor((axis + 1) / width).alias(name) for name, axis in zip("xyz", axes)]


def nearest_places(points: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """The ``k`` targets nearest to each point: ``point``, ``rank`` from 1, ``target`` and ``km``; smaller targets win ties.

    ``points`` has unique ``point``, ``targets`` unique ``target``, both ``lat`` and ``lng`` in degrees.

    A point looks for the smallest cell around it that holds ``k`` targets. None of its ``k`` nearest is
    farther away than that cell is long, so all lie in the cells of twice the width
    that touch its own. Dense areas are searched in small cells and remote ones in large cells, and no point meets
    all targets unless there are hardly any. Of targets at one place only the first ``k`` can count.
    """
    here = Window.partitionBy("lat", "lng").orderBy("target")
    some = targets.select("target", "lat", "lng").dropna().withColumn("n", F.row_number().over(here)).where(F.col("n") <= k).drop("n")
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    filed = some.withColumn("level", levels).select("*", *_cells(F.col("level")))
    full = filed.groupBy("level", "x", "y", "z").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") >= k) | (F.col("level") == LEVELS - 1))
    asked = points.select("point", "lat", "lng").dropna().withColumn("level", levels).select("*", *_cells(F.col("level")))
    enough = asked.join(full, ["level", "x", "y", "z"]).groupBy("point", "lat", "lng").agg(F.min("level").alias("level"))
    searched = enough.withColumn("level", F.least(F.col("level") + 1, F.lit(LEVELS - 1))).select("*", *_cells(F.col("level")))
    for axis in "xyz":
        searched = searched.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    near = searched.join(filed.withColumnsRenamed({"lat": "lat2", "lng": "lng2"}), ["level", "x", "y", "z"])
    near = near.select("point", "target", distance_km("lat", "lng", "lat2", "lng2").alias("km"))
    rank = F.row_number().over(Window.partitionBy("point").orderBy("km", "target"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("point", "rank", "target", "km")


def nearest_sellers(customers: DataFrame, sellers: DataFrame, places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sellers nearest to each postal code of customers, among codes and sellers with a known place."""
    codes = customers.select(F.col("customer_zip_code_prefix").alias("postal_code")).distinct().join(places, "postal_code")
    settled = sellers.join(places, F.col("seller_zip_code_prefix") == F.col("postal_code")).select(F.col("seller_id").alias("target"), "lat", "lng")
    found = nearest_places(codes.withColumnRenamed("postal_code", "point"), settled, k)
    return found.select(F.col("point").alias("postal_code"), "rank", F.col("target").alias("seller_id"), "km")
