"""Queries for auditing the fees that the company pays and charges."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.jobs.closing import publish_rows
from tallybridge.operators import billing, fee_audit, pricing, sweeps
from tallybridge.operators.reconciliation import ROW_IDS, reconcile
from tallybridge.queries.defaults import COMPANY, resolve_output_folder
from tallybridge.sources.tables import (
    read_postings_and_entries,
    read_table,
    read_tables,
)


def transfer_sweep_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each sweep's fee to the preceding credit and report the transfers."""
    return sweeps.fee_transfers(read_table(spark, data_dir, "bank_postings"))


def sweep_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many deposits each bank sweeps to the company, and with what delay."""
    return sweeps.summarize_sweep_delays(read_table(spark, data_dir, "bank_postings"))


def audit_commissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the rate charged on each reconciled credit with the bank's tariff."""
    reconciliation = reconcile(*read_postings_and_entries(spark, data_dir))
    audit = fee_audit.audit_rates(
        reconciliation, read_table(spark, data_dir, "tariffs")
    )
    return publish_rows(audit, resolve_output_folder(spark, output_dir), "fee_audit")


def audit_commissions_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit bank fees with a half-cent tolerance to avoid false positives from rounding."""
    reconciliation = reconcile(*read_postings_and_entries(spark, data_dir))
    return fee_audit.audit_amounts(
        reconciliation, read_table(spark, data_dir, "tariffs")
    ).select(
        *ROW_IDS, "commission_banks", "expected_fee", "fee_gap", "is_correct_commission"
    )


def fee_discrepancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and size of fee rate discrepancies per bank and currency."""
    tariffs = read_table(spark, data_dir, "tariffs")
    return fee_audit.summarize_rate_discrepancies(
        *read_postings_and_entries(spark, data_dir), tariffs
    )


def bank_overcharge_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each bank's monthly overcharges and undercharges relative to its tariff."""
    return fee_audit.summarize_overcharges(
        *read_tables(spark, data_dir, "bank_postings", "tariffs")
    )


def unreported_bank_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bank fees into those matched to a register entry and those missing from reports."""
    return fee_audit.summarize_fees_by_match_status(
        *read_postings_and_entries(spark, data_dir)
    )


def charged_rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the history of the fee rates that each bank actually charged."""
    return fee_audit.find_rate_periods(
        *read_tables(spark, data_dir, "bank_postings", "tariffs")
    )


def tariff_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider and currency pairs that are in use but have no tariff."""
    return pricing.find_missing_tariffs(
        *read_postings_and_entries(spark, data_dir),
        read_table(spark, data_dir, "tariffs")
    )


def min_deposit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients who deposit less than the minimum agreed with the bank."""
    return pricing.find_deposits_below_minimum(
        *read_tables(spark, data_dir, "bank_postings", "tariffs")
    )


def reprice_at_other_banks(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Find the bank that would have been cheapest for each client's actual transaction volume."""
    postings, tariffs = read_tables(spark, data_dir, "bank_postings", "tariffs")
    return pricing.find_cheapest_banks(postings, tariffs, company)


def audit_payout_commissions(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """List payouts whose commission does not match the company's own tariff."""
    entries, tariffs = read_tables(spark, data_dir, "register_entries", "tariffs")
    return billing.faulty_payout_commissions(entries, tariffs, company)


def unpaid_account_fees(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """List accounts whose monthly fee was unpaid, underpaid or overpaid."""
    entries, tariffs = read_tables(spark, data_dir, "register_entries", "tariffs")
    return billing.account_fee_differences(entries, tariffs, company)


def missing_service_months(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Find the months in which no client paid an account fee."""
    return billing.unbilled_months(
        read_table(spark, data_dir, "register_entries"), company
    )
