"""Format a delivery's validation failures as an ordered, human-readable log."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.operators.validation import format_violation, explode_failures
from tallybridge.plans.joins import lookup_join
from tallybridge.plans.sequences import running_count, running_sum, build_sequences
from tallybridge.plans.storage import checkpoint_to_storage


class DatasetLogFormat(NamedTuple):
    """The dataset name, title and null placeholder used in a validation log."""

    name: str
    title: str
    missing: str


# Log message text, and the order in which a record's fields are reported.
STATEMENTS = DatasetLogFormat(
    "statements", "Merging and Validating Banks' Records", "None"
)
REGISTER = DatasetLogFormat("register", "Register Validation", "nan")
ALL_VALID = "All data has been uploaded and is valid."
ERRORS_FOUND = "Validation errors found:"
FIELD_ORDER = (
    "account_name",
    "datetime",
    "transaction_id",
    "provider_name",
    "currency",
    "provider_id",
    "operation_type",
    "amount",
    "debit",
    "credit",
    "commission",
    "commentary",
    "client_name",
    "description",
)


def build_log_lines(
    validated_df: DataFrame, row_keys: Sequence[str], log_format: DatasetLogFormat
) -> DataFrame:
    """Return a status header as line 0, then one numbered line per failure from ``with_failures``.

    ``row_keys`` lists the delivery id, any part keys, and finally the record's sequential number
    within them. ``row_no`` is a zero-based record index across all files. Computing it shuffles
    only the per-file row counts and the violations, never the valid records.
    """
    *file_keys, index_col = row_keys
    dataset_name = F.lit(log_format.name).alias("dataset")
    file_counts = validated_df.groupBy(*file_keys).agg(
        dataset_name, F.count("*").alias("n"), F.min(index_col).alias("first")
    )
    file_offsets = build_sequences(
        checkpoint_to_storage(file_counts), ["dataset"], file_keys
    ).scan(end=running_sum(F.col("n")))
    violations = lookup_join(
        explode_failures(validated_df, row_keys),
        file_offsets.rows,
        file_keys,
        "inner",
        row_id=index_col,
    )
    row_no = F.col("end") - F.col("n") + F.col(index_col) - F.col("first")
    violations = checkpoint_to_storage(violations.withColumn("row_no", row_no))

    field_no = F.array_position(F.lit(list(FIELD_ORDER)), F.col("field_name"))
    lines = build_sequences(violations, ["dataset"], ["row_no", field_no]).scan(
        line_no=running_count()
    )
    prefix = F.concat(
        F.lit(f"{log_format.title} Row "), F.col("row_no").cast("string"), F.lit(": ")
    )
    status_message = (
        f"{log_format.title}: {ALL_VALID if violations.isEmpty() else ERRORS_FOUND}"
    )
    header = validated_df.sparkSession.range(1, numPartitions=1).select(
        dataset_name,
        F.col("id").alias("line_no"),
        F.lit(status_message).alias("message"),
    )
    return lines.rows.select(
        "dataset",
        "line_no",
        F.col(file_keys[0]).alias("source_id"),
        "row_no",
        "field_name",
        F.concat(prefix, format_violation(log_format.missing)).alias("message"),
    ).unionByName(header, allowMissingColumns=True)
