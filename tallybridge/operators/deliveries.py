"""Monitor incoming deliveries for duplicates and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.nulls import all_not_null
from tallybridge.plans.sequences import (
    group_aggregate,
    previous_non_null,
    build_sequences,
)
from tallybridge.plans.storage import checkpoint_to_storage


def fingerprints(
    deliveries: DataFrame,
    source_table: str,
    id_col: str,
    name_col: str,
    content_col: str,
) -> DataFrame:
    """Reduce deliveries to their size and SHA-256 digest to avoid shuffling their content."""
    return deliveries.select(
        F.lit(source_table).alias("source_table"),
        F.col(id_col).alias("delivery_id"),
        F.col(name_col).alias("name"),
        "received_at",
        F.octet_length(content_col).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(F.col(content_col).cast("binary"), 256)).alias("digest"),
    )


def find_duplicate_deliveries(delivery_fingerprints: DataFrame) -> DataFrame:
    """Return deliveries that duplicate earlier content from the same source, with the original id."""
    by_digest = build_sequences(
        checkpoint_to_storage(delivery_fingerprints),
        ["digest", "source_table"],
        ["delivery_id"],
    )
    return (
        by_digest.scan(
            original=group_aggregate(
                F.min, F.struct("received_at", "delivery_id", "name")
            )
        )
        .rows.filter(F.col("delivery_id") != F.col("original.delivery_id"))
        .select(
            "source_table",
            "delivery_id",
            F.col("original.delivery_id").alias("original_id"),
            "n_bytes",
            (F.col("name") != F.col("original.name")).alias("is_renamed"),
        )
    )


def detect_schema_drift(dialects: DataFrame) -> DataFrame:
    """Return files whose delimiter or set of headers differs from the sender's previous file."""
    file_schemas = checkpoint_to_storage(
        dialects.select(
            "file_id",
            "sender",
            "received_at",
            "field_delimiter",
            F.sort_array(F.array_distinct("header_names")).alias("names"),
        )
    ).filter(all_not_null(["sender", "names"]))
    by_sender = build_sequences(file_schemas, ["sender"], ["received_at", "file_id"])
    delimiter_changed = F.col("field_delimiter") != F.col("before.field_delimiter")
    return (
        by_sender.scan(
            before=previous_non_null(F.struct("file_id", "field_delimiter", "names"))
        )
        .rows.filter(delimiter_changed | (F.col("names") != F.col("before.names")))
        .select(
            "file_id",
            "sender",
            F.col("before.file_id").alias("previous_file_id"),
            delimiter_changed.alias("delimiter_changed"),
            F.array_except("names", "before.names").alias("added_names"),
            F.array_except("before.names", "names").alias("dropped_names"),
        )
    )
