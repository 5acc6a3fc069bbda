"""Append-only streaming jobs: ingestion, deduplication and fee alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybridge.functions.nulls import row_digest
from tallybridge.operators.fee_audit import find_fee_alerts
from tallybridge.plans.copies import deduplicate_within_batches
from tallybridge.schemas import STATEMENT_FIELDS
from tallybridge.sources.statements import statement_text_from_files, cast_statements
from tallybridge.streaming.running import (
    AVAILABLE_NOW,
    Trigger,
    large_state,
    start_append_stream,
)


def start_ingest(
    files: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Parse incoming statement files and append the typed postings to ``ingested_postings``."""
    postings = cast_statements(statement_text_from_files(files, ["file_id"]))
    return start_append_stream(postings, output_dir, "ingested_postings", trigger)


def start_deduplication(
    postings: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate postings on the ten statement fields and append them to ``distinct_postings``.

    The state store holds one 32-byte digest per distinct posting, regardless of row size.
    """
    hashed = postings.select(
        *STATEMENT_FIELDS, row_digest(STATEMENT_FIELDS).alias("digest")
    )
    deduplicated = (
        deduplicate_within_batches(hashed, "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    with large_state(postings.sparkSession):
        return start_append_stream(
            deduplicated, output_dir, "distinct_postings", trigger
        )


def start_fee_alerts(
    postings: DataFrame,
    tariffs: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append debits whose fee does not match their tariff to ``fee_alerts``."""
    return start_append_stream(
        find_fee_alerts(postings, tariffs), output_dir, "fee_alerts", trigger
    )
