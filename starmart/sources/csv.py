"""Headered UTF-8 CSV: reading raw sources with declared types and exporting reports.

The format: one header line; a field holding a comma, quote, CR or LF is quoted,
with quotes doubled; NULL is an empty unquoted field and empty text is ``""``;
timestamps are ``yyyy-MM-dd HH:mm:ss``; money is a plain decimal, never exponent
form (money columns are decimals, which Spark prints plainly).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources.parquet import read_text, write_bytes
from starmart.sources.schemas import RAW_SCHEMAS, SchemaMismatch

MANIFEST = "manifest.json"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Sources whose free text may hold line breaks. Their files are parsed as whole
# multi-line records, which cannot split one file across tasks; other sources keep
# splittable line-by-line parsing.
MULTILINE_SOURCES = frozenset({"order_reviews"})

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    # Blanks are data: the writer would otherwise trim them by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


# Marker for empty unquoted fields on read; a NUL character never occurs in the text.
_READ_NULL = "\u0000"


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> str:
    """Write ``df`` as a CSV folder at ``path``; ``overwrite`` replaces earlier files.

    ``single_file`` funnels the rows through one task and suits only small reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_COMMON).option("emptyValue", '""').option("lineSep", "\n").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False, strict: bool = True) -> DataFrame:
    """Read a CSV folder or file with a declared schema; no inference pass.

    ``strict`` fails on a malformed value (for example an unparsable timestamp)
    instead of turning it into NULL.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        # The parser returns this value for an empty unquoted field, which then
        # reads as NULL; a quoted empty field stays empty text.
        .option("nullValue", _READ_NULL)
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )


def csv_columns(spark: SparkSession, path: str, multiline: bool = False) -> list[str]:
    """The column names in the header of the CSV at ``path``."""
    return spark.read.options(**_COMMON).option("multiLine", str(multiline)).csv(path).columns


def read_raw_csv(spark: SparkSession, root: str, names=None, strict: bool = True) -> dict[str, DataFrame]:
    """The raw sources from ``{root}/{name}.csv`` (file or folder) with declared types."""
    names = list(names or RAW_SCHEMAS)
    return {
        n: read_csv(spark, f"{root.rstrip('/')}/{n}.csv", RAW_SCHEMAS[n], multiline=n in MULTILINE_SOURCES, strict=strict)
        for n in names
    }


def write_raw_csv(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write raw sources as ``{root}/{name}.csv`` folders in the format read back above."""
    return {n: write_csv(df, f"{root.rstrip('/')}/{n}.csv") for n, df in tables.items()}


def write_manifest(spark: SparkSession, root: str, files: Mapping[str, str]) -> None:
    """Say which file or folder below ``root`` holds each source; a manifest is written once."""
    if not write_bytes(spark, f"{root.rstrip('/')}/{MANIFEST}", json.dumps(dict(files)).encode()):
        raise FileExistsError(f"{root} has a manifest")


def read_manifest(spark: SparkSession, root: str) -> dict[str, str] | None:
    """Source name to CSV file name for the raw folder ``root``; None if it has no manifest."""
    text = read_text(spark, f"{root.rstrip('/')}/{MANIFEST}")
    return None if text is None else json.loads(text)


def read_listed_csv(spark: SparkSession, root: str, manifest: Mapping[str, str], name: str) -> DataFrame:
    """One source from the CSV that the manifest names, with its declared types.

    Columns are found by their header; a source that isn't listed, a missing file or a missing column fails.
    """
    if name not in manifest:
        raise FileNotFoundError(f"the manifest in {root} lists no {name}")
    path, schema = f"{root.rstrip('/')}/{manifest[name]}", RAW_SCHEMAS[name]
    multiline = name in MULTILINE_SOURCES
    header = csv_columns(spark, path, multiline)
    missing = [c for c in schema.names if c not in header]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    given = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in header])
    return read_csv(spark, path, given, multiline=multiline).select(*schema.names)
