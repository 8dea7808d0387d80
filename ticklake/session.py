"""Session settings and the shared working folder.

Jobs that write tables (stores, rollups, stream sinks and checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage visible to every executor; a machine-local
temporary folder would lose data when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Streaming state (dedup keys, open windows) kept in RocksDB off the JVM heap,
# with changelog checkpoints so each micro-batch uploads only what changed.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job here assumes (UTC, AQE), and RocksDB
    streaming state unless the cluster already chose a state store."""
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)
    default_provider = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", default_provider)
    if current == default_provider:
        for key, value in STATE_STORE_SETTINGS.items():
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when a cluster names none: jobs that write must not fall back to a
    machine-local folder there. A local-mode session without the setting gets
    a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own temporary folder serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticklake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder for tables and checkpoints"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ticklake/{job}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created in this run.

    Goes through the Hadoop FileSystem of the path, so it works on the
    shared storage the checkpoint root lives on. Only call it with a folder
    name the job generated itself, never with a path it was given.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; False for a file or if there is nothing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, in one piece, over an earlier one of that name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        out.write(text.encode())
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a file written by ``write_note``; None if there is none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    source = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
