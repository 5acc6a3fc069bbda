"""Read and write named datasets in an output directory. A write overwrites only its own dataset."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybridge.plans.storage import exists
from tallybridge.schemas import TEXT, TIME, schema_of

# RFC 4180 quoting with no trimming. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a dataset as CSV part files, each with a header."""
    timestamp_cols = [field.name for field in df.schema if field.dataType == TIME]
    formatted = df.withColumns(
        {column: F.col(column).cast("string") for column in timestamp_cols}
    )
    formatted.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        f"{output_dir}/{name}"
    )


def read_csv(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a dataset written by ``write_csv``, round-tripping its values exactly."""
    # A null sentinel that never occurs in the data lets the reader distinguish "" from null.
    raw = (
        spark.read.schema(schema_of(**dict.fromkeys(schema.names, TEXT)))
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(f"{output_dir}/{name}")
    )
    return raw.select([F.col(field.name).cast(field.dataType) for field in schema])


def write_parquet(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a dataset as Parquet and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(f"{output_dir}/{name}")
    return read_parquet(df.sparkSession, output_dir, name, df.schema)


def read_parquet(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet dataset with ``schema``, or return an empty DataFrame if it does not exist."""
    path = f"{output_dir}/{name}"
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(schema.names)
    return empty_dataframe(spark, schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)
