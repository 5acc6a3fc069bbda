"""Parse the company's register from comma-separated exports that start with a header row.

Only empty or missing cells become null: ``NA`` stays a string and IDs keep their leading zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.functions.accounts import account_holder, provider_or_default
from tallybridge.schemas import REGISTER_FIELDS
from tallybridge.sources.casting import cast_fields
from tallybridge.sources.deliveries import export_reader
from tallybridge.sources.large_files import read_csv_chunks
from tallybridge.sources.records import extract_named_cells, split_record_blocks


def register_text_from_files(
    files: DataFrame, keys: Sequence[str] = ("export_id",)
) -> DataFrame:
    """Parse ``csv_text`` into ``keys``, a 0-based ``row_index`` and the ten fields as strings."""
    blocks = split_record_blocks(files, keys, F.lit(","), preamble=0)
    cells = F.col("cells")
    return extract_named_cells(blocks, REGISTER_FIELDS, last_wins=False).select(
        *keys,
        (F.col("record_no") - 1).alias("row_index"),
        *[
            F.when(cells[name] != "", cells[name]).alias(name)
            for name in REGISTER_FIELDS
        ],
    )


def scan_register_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Like ``register_text_from_files``, but read ``*.csv`` files of any size under a directory."""
    chunks = read_csv_chunks(export_reader(spark, input_dir), input_dir, ",")
    return register_text_from_files(chunks, ["path", "records_before"]).select(
        F.col("path").alias("export_id"),
        (F.col("records_before") + F.col("row_index")).alias("row_index"),
        *REGISTER_FIELDS,
    )


def cast_register(register_text: DataFrame) -> DataFrame:
    """Cast the fields, fill in missing providers and add the ``client_name`` that banks use."""
    return cast_fields(register_text, REGISTER_FIELDS).withColumns(
        {"provider_name": provider_or_default(), "client_name": account_holder()}
    )
