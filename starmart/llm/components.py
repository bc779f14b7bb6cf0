"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node but the smallest of each component.

    ``links`` has the columns ``a`` and ``b``. Alternates two steps until all links are stars
    around their smallest node: every node hangs its larger neighbours on its smallest neighbour (large-star), then its
    smaller neighbours and itself on the smallest of them (small-star). Both are a grouped
    minimum and a join, so no component is ever gathered in one place.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    edges = stored(edges, "components")
    while not _all_stars(edges):
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy(F.col("node").alias("hub")).agg(F.least(F.min("component"), F.min("node")).alias("least"))
        large = both.join(least, F.col("node") == F.col("hub")).where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        least = large.groupBy(F.col("node").alias("hub")).agg(F.min("component").alias("least"))
        small = large.join(least, F.col("node") == F.col("hub")).where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = stored(small.union(least.select(F.col("hub").alias("node"), F.col("least").alias("component"))).distinct(), "components")
    return edges


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("node").alias("end"), F.lit(1).alias("below")).union(edges.select("component", F.lit(0)))
    seen = ends.groupBy("end").agg(F.sum("below").alias("above"), F.min("below").alias("leaf"))
    return not seen.agg(F.max((F.col("above") > 1) | ((F.col("above") == 1) & (F.col("leaf") == 0)))).first()[0]
