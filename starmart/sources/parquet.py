"""Parquet sinks and scans for star tables and reports.

Outputs are written into a folder of their own per run and published by adding a
new numbered ``_CURRENT`` pointer file once every table of the run is complete. Readers
resolve the pointer, so they never see a table mixing rows of two runs, and a run
that stopped part-way is simply never published.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet at ``path``; ``overwrite`` replaces every earlier file."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], root: str, mode: str = "overwrite") -> dict[str, str]:
    """One Parquet folder per table below ``root``; returns name → path."""
    return {name: write_table(df, f"{root.rstrip('/')}/{name}", mode) for name, df in tables.items()}


def read_tables(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in names}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_bytes(spark: SparkSession, path: str, data: bytes) -> bool:
    """Write a small file under a new name through the cluster file system.

    The bytes go to a temporary name first and are renamed to ``path`` only if no
    file has that name yet, so a reader never sees a partly written file and an
    existing file is never replaced. Returns False when ``path`` already exists.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return False
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(data))
    out.close()
    if fs.exists(target):
        return False
    return bool(fs.rename(tmp, target))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def _versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    fs, folder = _fs(spark, root)
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        head, _, tail = name.rpartition(".")
        if head == prefix and tail.isdigit():
            found.append(int(tail))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, prefix: str) -> tuple[int, str | None]:
    """Number and text of the newest ``{root}/{prefix}.NNNNNNNNNN`` file; 0 and None before the first."""
    versions = _versions(spark, root, prefix)
    if not versions:
        return 0, None
    return versions[-1], read_text(spark, f"{root.rstrip('/')}/{prefix}.{versions[-1]:010d}")


def write_version(spark: SparkSession, root: str, prefix: str, n: int, text: str) -> bool:
    """Write ``text`` as version ``n`` of ``prefix``; False if another writer has taken that number.

    Versions are only ever added, never replaced. A writer that has read version n - 1 and
    gets n has missed no change.
    """
    return write_bytes(spark, f"{root.rstrip('/')}/{prefix}.{n:010d}", text.encode("utf-8"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _fs(spark, path)
    return bool(fs.exists(target))


def new_run(root: str) -> str:
    """A fresh, unpublished run folder below ``root``."""
    return f"{root.rstrip('/')}/runs/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, run_dir: str) -> None:
    """Make ``run_dir`` the current outputs of ``root``."""
    while not write_version(spark, root, POINTER, latest_version(spark, root, POINTER)[0] + 1, run_dir):
        pass


def current_run(spark: SparkSession, root: str) -> str | None:
    """The published run folder of ``root``, or None before the first publish."""
    _, text = latest_version(spark, root, POINTER)
    return text.strip() if text else None
