"""Intermediate tables and Arrow batches shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import new_work_dir, ship_package


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later jobs start from the files, so a lost executor never repeats the work above,
    and Spark knows the table's real size when it plans the next join.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` has made, once nothing reads them any more."""
    for table in tables:
        path = table.__dict__.pop("_stored_at")
        folder = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package known to Python workers, and hand them texts in batches of 2000 rows.

    Spark's default of 10,000 rows suits numbers; as texts they fill hundreds of MB on either side. Another
    setting than the default stays.
    """
    ship_package(spark)
    if spark.conf.get(ROWS_PER_BATCH) == "10000":
        spark.conf.set(ROWS_PER_BATCH, "2000")


def return_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks, and the C library keeps what large arrays have freed;
    on an executor that memory is missing for the shuffles that follow.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` of text in each slice.

    A longer text makes a slice of its own; no text is split.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = size = 0
        for i, n in enumerate(lengths):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)
    return_memory()


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of two or more rows with equal whole-number ``keys``, from batches sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([rest, table]) if rest is not None else table).combine_chunks()
        columns = np.stack([table[c].to_numpy() for c in keys])
        cuts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            if b - a > 1:
                yield table.slice(a, b - a)
        rest = table.slice(cuts[-1]) if len(cuts) else table
    if rest is not None and rest.num_rows > 1:
        yield rest
    return_memory()


def map_text(
    df: DataFrame, text_col: str, keep: list[str], added: str, make: Callable[[], Callable[[pa.Array], list]], max_bytes: int = 500_000
) -> DataFrame:
    """The columns ``keep`` of ``df`` plus columns computed from whole texts in Arrow batches.

    ``added`` declares the new columns (``"name type, ..."``); one of them replaces a kept
    column of the same name. ``make`` is called once per task and returns a function from a
    text column, NULL read as empty, to one list or array per new column. It gets about
    ``max_bytes`` of text at a time.
    """
    prepare_workers(df.sparkSession)
    new = T.StructType.fromDDL(added)
    names = [c for c in keep if c not in new.names]
    text = "text_of_row"
    while text in names:
        text += "_"
    given = df.select(*(F.col(f"`{c}`") for c in names), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias(text))
    schema = T.StructType([*given.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        types = [to_arrow_type(f.dataType) for f in new.fields]
        for part in small_slices(batches, text, max_bytes):
            columns = [pa.array(c, t) for c, t in zip(compute(part.column(text)), types)]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *columns], names=schema.names)

    return given.mapInArrow(run, schema)
