"""Read stored tables. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema declared in ``tallybridge.schemas``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_postings_and_entries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ``bank_postings`` and ``register_entries`` tables."""
    return read_tables(spark, data_dir, "bank_postings", "register_entries")
