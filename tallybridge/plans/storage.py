"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class StoredFile(NamedTuple):
    """A file's full path, size, and path components relative to the listed directory."""

    path: str
    size: int
    parts: list[str]


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tallybridge-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage a DataFrame as Parquet in shared storage and read it back, truncating its lineage.

    Unlike ``checkpoint_to_storage``, this allows column pruning. Iterative algorithms also use it:
    a checkpoint inherits its plan's size estimate, which joins multiply on each iteration until
    query planning runs out of memory, whereas a Parquet table reports its actual size.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_files(
    spark: SparkSession, directory: str, suffix: str
) -> Iterator[StoredFile]:
    """Recursively yield the files in a directory whose lowercased names end in ``suffix``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    root = fs.makeQualified(hadoop_path).toString()
    pending_dirs = [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            elif (path := status.getPath().toString()).lower().endswith(suffix):
                parts = list(filter(None, path.removeprefix(root).split("/")))
                yield StoredFile(path, status.getLen(), parts)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file that records job progress."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
