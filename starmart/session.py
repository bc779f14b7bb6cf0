"""Session settings and the shared work folder.

The library never creates its own session for callers; :func:`local_session` exists
for tests and command-line runs on one machine.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and coalesces
# shuffle partitions at runtime and splits skewed partitions; timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Keyed streaming state lives in RocksDB, off the JVM heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_session(master: str | None = None, app_name: str = "starmart") -> SparkSession:
    """Start (or reuse) a session with the recommended settings on the master that the environment names.

    A given ``master`` is passed on unchanged.
    """
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "starmart") -> SparkSession:
    """Start (or reuse) a local session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that a lost executor
    never loses state that lives only on its local disk. When the setting is unset
    on a local session (tests, one-machine runs) a fresh folder is created and
    registered; on a cluster an unset value is an error, because a machine-local
    folder would not be visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="starmart-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/starmart/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED = "starmart.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per session.

    Needed only by the operators that run Python functions inside tasks (the keyed
    streaming state). The package is zipped in memory, written below the shared
    checkpoint folder and added with ``addPyFile``, which every executor fetches.
    """
    if spark.conf.get(_SHIPPED, "false") == "true":
        return
    from starmart.sources.parquet import write_bytes

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    path = f"{new_work_dir(spark, 'pyfiles')}/starmart.zip"
    write_bytes(spark, path, buf.getvalue())
    spark.sparkContext.addPyFile(path)
    spark.conf.set(_SHIPPED, "true")


def reliable(df):
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    Used where one intermediate result feeds several jobs: the plan above it runs
    once (cached while the checkpoint is written), later jobs read the checkpoint
    files, and a lost executor never forces a recomputation from the sources.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    stable = cached.checkpoint(eager=True)
    cached.unpersist()
    return stable
