"""Differences between two full extracts of one source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_extracts(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two extracts with the same columns: ``key``, ``change``, ``old`` and ``new``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``old`` and ``new`` hold the other columns
    as structs, NULL where the row is absent. NULL equals NULL, and text compares exactly.
    ``key`` is unique and never NULL in each extract.
    """
    columns = [c for c in later.columns if c != key]
    sides = [extract.select(key, F.struct(*columns).alias(side)) for extract, side in ((earlier, "old"), (later, "new"))]
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    both = sides[0].join(sides[1], key, "full_outer")
    return both.select(key, change.alias("change"), "old", "new").where(F.col("change").isNotNull())
