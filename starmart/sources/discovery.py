"""Find the column types of CSV files that nobody declared, from all their values.

Every value is tested against every kind of value, and each task combines its answers before
they meet, so one value anywhere can decide and no sample can mislead. A column gets the
first kind that all its values fit; what doesn't survive as a number stays text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.csv import csv_columns, read_csv

# A number as it is written back: no blanks, no plus sign and no needless zero in front.
WHOLE = r"^-?(0|[1-9][0-9]*)$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE]-?[0-9]+)?$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MAX_DIGITS = 38


@dataclass(frozen=True)
class FoundColumn:
    """A column's kind (``integer``, ``decimal``, ``timestamp`` or ``text``), the type that holds all its values, and how many it has."""

    name: str
    kind: str
    dtype: T.DataType
    n_values: int


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the CSV at ``path`` goes on over a line break.

    Such a field leaves an odd number of quotes on its first line, as quotes within fields are
    doubled. Files without one can be split over tasks anywhere between lines.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _tests(value: Column) -> dict[str, Column]:
    """Aggregates over one text column: what all its values fit, and how many digits numbers need."""
    fits = lambda test: F.coalesce(F.bool_and(F.when(value.isNotNull(), test)), F.lit(False))
    digits = F.regexp_replace(F.regexp_replace(value, r"^-", ""), r"[eE].*$", "")
    return {
        "n_values": F.count(value),
        "integer": fits(value.rlike(WHOLE) & value.try_cast("bigint").isNotNull()),
        "decimal": fits(value.rlike(NUMBER)),
        "timestamp": fits(value.rlike(TIME) & value.try_cast("timestamp_ntz").isNotNull()),
        "exponent": F.coalesce(F.bool_or(value.rlike("[eE]")), F.lit(False)),
        "before": F.coalesce(F.max(F.length(F.substring_index(digits, ".", 1))), F.lit(0)),
        "after": F.coalesce(F.max(F.length(digits) - F.length(F.substring_index(digits, ".", 1)) - 1), F.lit(0)),
    }


def _found(name: str, seen) -> FoundColumn:
    if seen["integer"]:
        return FoundColumn(name, "integer", T.LongType(), seen["n_values"])
    if seen["decimal"]:
        places = max(seen["after"], 0)
        exact = not seen["exponent"] and seen["before"] + places <= MAX_DIGITS
        return FoundColumn(name, "decimal", T.DecimalType(seen["before"] + places, places) if exact else T.DoubleType(), seen["n_values"])
    if seen["timestamp"]:
        return FoundColumn(name, "timestamp", T.TimestampNTZType(), seen["n_values"])
    return FoundColumn(name, "text", T.StringType(), seen["n_values"])


def find_column_types(spark: SparkSession, path: str, multiline: bool | None = None) -> list[FoundColumn]:
    """The columns of the headered CSV at ``path`` in their order, with the type that all their values fit.

    An empty unquoted field is NULL and decides nothing; empty text (``""``) is text. A column
    without values is text. Decimals keep all their digits, unless an exponent or more than 38 digits
    call for a double. The file is read once, and once more as lines if ``multiline`` isn't given.
    """
    multiline = holds_line_breaks(spark, path) if multiline is None else multiline
    names = csv_columns(spark, path, multiline)
    texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    table = read_csv(spark, path, texts, multiline=multiline)
    tests = [F.struct(*(test.alias(k) for k, test in _tests(F.col(c)).items())).alias(c) for c in texts.names]
    seen = table.agg(*tests).first()
    return [_found(name, seen[i]) for i, name in enumerate(names)]


def read_discovered_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[FoundColumn]]:
    """The headered CSV at ``path`` with the types that its values fit, and those findings."""
    multiline = holds_line_breaks(spark, path)
    found = find_column_types(spark, path, multiline)
    schema = T.StructType([T.StructField(c.name, c.dtype) for c in found])
    return read_csv(spark, path, schema, multiline=multiline), found
