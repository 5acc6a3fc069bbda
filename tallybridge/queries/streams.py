"""Streaming jobs that run over stored tables until all available data is processed.

Each job processes its input files in load order. When rerun with the same output directory, it
resumes and processes only new files. Each query returns its job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators.fee_audit import find_fee_alerts
from tallybridge.operators.reports import daily_turnover
from tallybridge.queries.defaults import (
    COMPANY,
    read_accepted_currencies,
    resolve_output_folder,
)
from tallybridge.schemas import ID, STATEMENT_FIELDS, schema_of
from tallybridge.sinks.datasets import read_parquet
from tallybridge.sources.tables import read_table
from tallybridge.streaming import matches, postings, sweep_fees, totals
from tallybridge.streaming.running import read_table_stream


def stream_statement_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming statement file to the typed statement table exactly once."""
    output_dir = resolve_output_folder(spark, output_dir)
    files = read_table_stream(spark, data_dir, "statement_files")
    postings.start_ingest(files, output_dir).awaitTermination()
    schema = schema_of(file_id=ID, record_no=ID, **STATEMENT_FIELDS)
    return read_parquet(spark, output_dir, "ingested_postings", schema)


def stream_dedup_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the posting stream so that postings resent by banks are emitted only once."""
    output_dir = resolve_output_folder(spark, output_dir)
    stream = read_table_stream(spark, data_dir, "bank_postings")
    postings.start_deduplication(stream, output_dir).awaitTermination()
    return read_parquet(
        spark, output_dir, "distinct_postings", schema_of(**STATEMENT_FIELDS)
    )


def stream_fee_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming debit whose fee does not match the bank's tariff."""
    output_dir = resolve_output_folder(spark, output_dir)
    stream = read_table_stream(spark, data_dir, "bank_postings")
    tariffs = read_table(spark, data_dir, "tariffs")
    postings.start_fee_alerts(stream, tariffs, output_dir).awaitTermination()
    return read_parquet(
        spark, output_dir, "fee_alerts", find_fee_alerts(stream, tariffs).schema
    )


def stream_register_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming register exports and maintain daily failure counts per field."""
    output_dir = resolve_output_folder(spark, output_dir)
    exports = read_table_stream(spark, data_dir, "register_files")
    currencies = read_accepted_currencies(spark, data_dir)
    totals.start_register_validation(exports, currencies, output_dir).awaitTermination()
    return read_parquet(
        spark, output_dir, "daily_failures", totals.DAILY_FAILURES_SCHEMA
    )


def stream_daily_turnover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company: str = COMPANY,
) -> DataFrame:
    """Incrementally update daily deposits, payouts and commissions from the entry stream."""
    output_dir = resolve_output_folder(spark, output_dir)
    entries = read_table_stream(spark, data_dir, "register_entries")
    totals.start_daily_turnover(entries, company, output_dir).awaitTermination()
    schema = daily_turnover(entries, company).schema
    return read_parquet(spark, output_dir, "daily_turnover", schema)


def stream_fee_transfer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attach sweep fees to credits in the posting stream, correcting for late-arriving data."""
    output_dir = resolve_output_folder(spark, output_dir)
    stream = read_table_stream(spark, data_dir, "bank_postings")
    sweep_fees.start_fee_transfer(stream, output_dir).awaitTermination()
    return sweep_fees.get_credit_fees_journal(spark, output_dir).read()


def stream_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the posting and entry streams, regardless of which side arrives first."""
    output_dir = resolve_output_folder(spark, output_dir)
    streams = [
        read_table_stream(spark, data_dir, name)
        for name in ("bank_postings", "register_entries")
    ]
    matches.start_reconciliation(*streams, output_dir).awaitTermination()
    return matches.read_current_reconciliation(spark, output_dir)
