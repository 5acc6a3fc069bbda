"""Read raw input from a directory of standalone files, or from tables with one file per row.

Spark silently skips empty files and *hidden* files, whose name or directory starts with an
underscore or a dot. This module checks for them explicitly to prevent silent data loss.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType

from tallybridge.plans.storage import exists, list_files
from tallybridge.schemas import ID, TEXT, TIME, schema_of
from tallybridge.sources.tables import read_table, table_path

_BINARY_FILE_SCHEMA = schema_of(
    path=TEXT, modificationTime=TimestampType(), length=ID, content=BinaryType()
)


def has_table(spark: SparkSession, input_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``input_dir``."""
    return exists(spark, table_path(input_dir, name))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``statement_archives`` table, falling back to ``*.zip`` files under ``input_dir``.

    File lookup is recursive and case-insensitive, and each file's path is its ``archive_id``. Files
    that Spark skips are included with empty content, so they are reported as unreadable.
    """
    if has_table(spark, input_dir, "statement_archives"):
        return read_table(spark, input_dir, "statement_archives")
    files = _read_binary_files(_reader_for_extension(spark, "zip"), input_dir)
    skipped_paths = [
        file.path
        for file in list_files(spark, input_dir, ".zip")
        if not file.size or _is_hidden(file.parts)
    ]
    if skipped_paths:
        placeholders = pa.table(
            {"path": skipped_paths, "content": [b""] * len(skipped_paths)}
        )
        files = files.unionByName(
            spark.createDataFrame(placeholders), allowMissingColumns=True
        )
    return _select_file_columns(files).toDF(
        "archive_id", "archive_name", "received_at", "zip_bytes"
    )


def read_register_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``register_files`` table, falling back to ``*.csv`` files under ``input_dir``.

    File lookup is case-insensitive. Each file's path is its ``export_id``, and its BOM is stripped.
    """
    if has_table(spark, input_dir, "register_files"):
        return read_table(spark, input_dir, "register_files")
    text = F.regexp_replace(F.col("content").cast("string"), r"\A\x{FEFF}", "")
    files = _read_binary_files(export_reader(spark, input_dir), input_dir).withColumn(
        "content", text
    )
    return _select_file_columns(files).toDF(
        "export_id", "file_name", "received_at", "csv_text"
    )


def export_reader(spark: SparkSession, input_dir: str) -> DataFrameReader:
    """Return a reader for CSV exports under ``input_dir``. Raise if a non-empty one is hidden."""
    for file in list_files(spark, input_dir, ".csv"):
        if file.size and _is_hidden(file.parts):
            raise ValueError(
                f"rename {file.path}: Spark skips names that start with '_' or '.'"
            )
    return _reader_for_extension(spark, "csv")


def _is_hidden(parts: list[str]) -> bool:
    return any(part[0] == "." or (part[0] == "_" and "=" not in part) for part in parts)


def _reader_for_extension(spark: SparkSession, extension: str) -> DataFrameReader:
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in extension)
    return spark.read.options(
        pathGlobFilter=f"*.{extension_glob}", recursiveFileLookup=True
    )


def _read_binary_files(reader: DataFrameReader, input_dir: str) -> DataFrame:
    return reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(input_dir)


def _select_file_columns(files: DataFrame) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    return files.select(
        "path", file_name, F.col("modificationTime").cast(TIME), "content"
    )
