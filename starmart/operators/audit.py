"""Data-quality audits of raw sources, returned as DataFrames.

Each audit is a single aggregation pass per source; sources are combined with
``unionByName`` so one action runs them all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import NATURAL_KEYS, REFERENCES


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_profile(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` for each table; repeated rows count."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
            )
            for name, df in catalog.items()
        ]
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value as stored (NULL is one value), largest first, then by value."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col(column).asc_nulls_last())
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_null)`` for each column, from one aggregation pass.

    ``count_if`` gives 0 on an empty table, and only NULL counts: empty text,
    blanks, zeros and NaN are present values.
    """
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "n_null").select(
        "column_name", F.col("n_null").cast("bigint").alias("n_null")
    )


def raw_null_profile(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, n_rows, n_null)`` for every column of every table."""
    frames = []
    for name, df in catalog.items():
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("__n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        frames.append(
            wide.unpivot(["__n_rows"], cols, "column_name", "n_null").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("__n_rows").cast("bigint").alias("n_rows"),
                F.col("n_null").cast("bigint").alias("n_null"),
            )
        )
    return _union(frames)


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct keys, repeated keys and exact copy rows of one table.

    One chain of two aggregations: rows are first counted per distinct whole row,
    then those counts are summed per key. Keys compare exactly and NULL is one value
    (grouping, not ``count(DISTINCT)``). Both aggregations combine rows map-side, so
    a hot key never lands whole in one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    per_key = per_row.groupBy(*keys).agg(F.sum("__c").alias("__c"), F.count(F.lit(1)).alias("__rows"))
    stats = per_key.agg(
        F.sum("__c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_keys"),
        F.count_if(F.col("__c") > 1).alias("n_repeated_keys"),
        F.sum("__rows").alias("n_distinct_rows"),
    )
    return stats.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_distinct_keys").cast("bigint").alias("n_distinct_keys"),
        F.col("n_repeated_keys").cast("bigint").alias("n_repeated_keys"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.coalesce(F.col("n_distinct_rows"), F.lit(0)))
        .cast("bigint")
        .alias("n_copy_rows"),
    )


def key_uniqueness_audit(catalog: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = NATURAL_KEYS) -> DataFrame:
    """Key profile of every table in ``catalog`` that has a declared natural key."""
    return _union(
        [
            key_profile(catalog[name], key_cols).select(
                F.lit(name).alias("table_name"), F.lit(",".join(key_cols)).alias("key_columns"), "*"
            )
            for name, key_cols in keys.items()
            if name in catalog
        ]
    )


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``(n_rows, n_orphans)``: child rows with a non-NULL reference, and those matching no parent.

    The child is first reduced to one row per referenced value, so the join sees
    distinct values on both sides and a hot reference is counted map-side.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("ref")).agg(
        F.count(F.lit(1)).alias("c")
    )
    parents = parent.select(F.col(parent_column).alias("ref")).where(F.col("ref").isNotNull()).groupBy("ref").agg(
        F.lit(True).alias("found")
    )
    joined = refs.join(parents, "ref", "left")
    return joined.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("n_orphans"),
    )


def orphan_reference_audit(catalog: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Orphan counts per ``child.column->parent.column`` relation whose tables are in ``catalog``."""
    return _union(
        [
            orphan_count(catalog[c], cc, catalog[p], pc).select(
                F.lit(f"{c}.{cc}->{p}.{pc}").alias("relation"), "n_rows", "n_orphans"
            )
            for c, cc, p, pc in references
            if c in catalog and p in catalog
        ]
    )


def untranslated_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Non-NULL product category names with no exact translation, with their product counts."""
    used = (
        products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_products"))
    )
    return used.join(category_names.select("product_category_name"), "product_category_name", "left_anti")


def multiset_mismatch(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: row counts of both tables and rows of either not matched one-to-one in the other.

    Both sides are tagged, unioned and counted per distinct whole row in one
    shuffle; copies must match copies and NULLs compare equal, as in grouping.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__l").alias("__l"), F.sum("__r").alias("__r"))
    diff = F.abs(F.col("__l") - F.col("__r"))
    return per_row.agg(
        F.coalesce(F.sum("__l"), F.lit(0)).cast("bigint").alias("n_left"),
        F.coalesce(F.sum("__r"), F.lit(0)).cast("bigint").alias("n_right"),
        F.coalesce(F.sum(diff), F.lit(0)).cast("bigint").alias("n_mismatched"),
    )
