"""Tables that grow by batches, as plain Parquet folders with one partition per batch.

A batch writes its partition in overwrite mode, so one that comes again, after a stop or by
mistake, replaces itself and counts once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources.parquet import exists, read_text, write_bytes, write_table


class ForeignStream(ValueError):
    """A stream with other saved progress than the one that has filled the tables."""


class BatchTables:
    """Tables with the given schemas below ``root``, each the union of its batches."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def write(self, batch_id, tables: Mapping[str, DataFrame]) -> None:
        """Store a batch of rows; one with the same ``batch_id`` is replaced."""
        for name, rows in tables.items():
            write_table(rows.select(*self.schemas[name].names), f"{self.root}/{name}/arrival={batch_id}")

    def write_from_stream(self, number: int, tables: Mapping[str, DataFrame], stream: str) -> None:
        """Store a micro-batch of the streaming query with the identity ``stream``.

        Numbers start again with new saved progress and would replace batches of the old, so the
        first stream keeps the tables, and any other is refused.
        """
        owner = f"{self.root}/_stream"
        write_bytes(self.spark, owner, stream.encode())
        if read_text(self.spark, owner) != stream:
            raise ForeignStream(f"{self.root} holds the batches of another stream")
        self.write(number, tables)

    def rows(self, name: str) -> DataFrame:
        """All rows of one table received so far."""
        schema = self.schemas[name]
        if not exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").select(*schema.names)


def project(schema: T.StructType, names) -> T.StructType:
    return reduce(lambda found, name: found.add(schema[name]), names, T.StructType())
