"""Queries that reconcile bank credits against the register."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.jobs.closing import publish_rows
from tallybridge.operators import controls, reconciliation, reversals
from tallybridge.queries.defaults import resolve_output_folder
from tallybridge.sources.tables import read_postings_and_entries


def reconcile_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match bank credits, with their sweep fees, against the register and publish the result."""
    reconciled = reconciliation.reconcile(*read_postings_and_entries(spark, data_dir))
    return publish_rows(
        reconciled, resolve_output_folder(spark, output_dir), "reconciliation"
    )


def reconcile_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile in both directions, using each credit and each income entry once."""
    return reconciliation.pair_one_to_one(*read_postings_and_entries(spark, data_dir))


def reconcile_nearest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit to the nearest income entry with the same payment key within an hour."""
    return reconciliation.find_nearest_entries(
        *read_postings_and_entries(spark, data_dir)
    )


def unbacked_register_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register income entries with no matching bank credit."""
    return reconciliation.find_unbacked_income(
        *read_postings_and_entries(spark, data_dir)
    )


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all credits are in the register, per month, bank and currency."""
    return controls.check_coverage(*read_postings_and_entries(spark, data_dir))


def unmatched_credit_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the credits still missing from the register into aging buckets."""
    return controls.credit_aging(*read_postings_and_entries(spark, data_dir))


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals of bank credits and register income."""
    return controls.control_totals(*read_postings_and_entries(spark, data_dir))


def open_items_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily reconciliation backlog."""
    return controls.daily_backlog(*read_postings_and_entries(spark, data_dir))


def match_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report register IDs duplicated by join fan-out and the resulting overstatement of income."""
    return controls.find_join_fanout(*read_postings_and_entries(spark, data_dir))


def statement_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days for which a bank's statements are missing."""
    return controls.statement_gaps(*read_postings_and_entries(spark, data_dir))


def reconciliation_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly bank totals to register totals via bank-only and register-only amounts."""
    return controls.bridge(*read_postings_and_entries(spark, data_dir))


def reversed_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each bank reversal to the original deposit and its register entry."""
    return reversals.trace_reversals(*read_postings_and_entries(spark, data_dir))
