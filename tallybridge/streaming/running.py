"""Helpers for reading tables as streams and starting streaming queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallybridge.schemas import TABLES

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``.
Trigger = Mapping[str, Any]

AVAILABLE_NOW: Trigger = {"availableNow": True}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options: Any
) -> DataFrame:
    """Read a table's existing and new files as a stream, in arrival order."""
    # Use a glob pattern so that the path can match a single file as well as a directory.
    path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(TABLES[name]).options(**options).parquet(path)


def start_append_stream(
    df: DataFrame, output_dir: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to the Parquet table ``name`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
    return start(writer, output_dir, name, trigger)


def start(
    writer: DataStreamWriter, output_dir: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``output_dir``."""
    checkpoint_dir = f"{output_dir}/checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB state with one partition per core for queries started in this context.

    Explicit session settings take precedence.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    with _temporary_conf(spark, unset):
        yield


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Use four state partitions, enough for daily totals, for queries started in this context."""
    with _temporary_conf(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings temporarily. Queries copy them at startup, so restoring is safe."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
