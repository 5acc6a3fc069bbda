"""Income and expense queries, from entry-level detail to monthly reports."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.jobs import closing
from tallybridge.operators import double_entry, ledger, reports
from tallybridge.operators.findings import summarize_findings
from tallybridge.operators.reconciliation import ROW_IDS, reconcile_per_credit
from tallybridge.operators.versions import deduplicate_records
from tallybridge.plans.storage import staged
from tallybridge.queries.defaults import (
    COMPANY,
    read_accepted_currencies,
    resolve_output_folder,
)
from tallybridge.sinks.datasets import write_parquet
from tallybridge.sources.tables import read_postings_and_entries, read_table


def close_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company: str = COMPANY,
) -> DataFrame:
    """Publish all datasets from raw archives and exports, and return the turnover report."""
    return closing.close_books(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir),
        read_table(spark, data_dir, "tariffs"),
        company,
        currencies=read_accepted_currencies(spark, data_dir),
    )


def classify_ledger(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Enrich each entry with its client, bank fee and measures for report drill-down."""
    tariffs = read_table(spark, data_dir, "tariffs")
    return ledger.classify_entries(
        *read_postings_and_entries(spark, data_dir), tariffs, company
    )


def monthly_provider_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company: str = COMPANY,
) -> DataFrame:
    """Build the dashboard feed: income and expense per month, provider and currency."""
    base = _load_monthly_base(spark, data_dir, company)
    return closing.publish_monthly_base(base, resolve_output_folder(spark, output_dir))


def monthly_turnover_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company: str = COMPANY,
) -> DataFrame:
    """Report income, expense and balance per month and currency."""
    base = _load_monthly_base(spark, data_dir, company)
    return closing.publish_turnover_report(
        base, resolve_output_folder(spark, output_dir)
    )


def monthly_type_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company: str = COMPANY,
) -> DataFrame:
    """Report monthly income and expense by type, with line numbers."""
    base = _load_monthly_base(spark, data_dir, company)
    report = closing.publish_type_report(base, resolve_output_folder(spark, output_dir))
    return reports.with_line_numbers(report, reports.BREAKDOWN_KEY)


def monthly_type_report_complete(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Break each month down into all six types, which add up to the turnover report."""
    return reports.build_complete_breakdown(
        _load_monthly_base(spark, data_dir, company)
    )


def turnover_trend(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Report the balance's month-over-month change, year-to-date total and running total."""
    return reports.build_turnover_trend(
        reports.build_turnover_report(_load_monthly_base(spark, data_dir, company))
    )


def turnover_without_copies(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Report turnover after deduplication, along with the overstatement caused by duplicates."""
    postings, entries = (
        staged(deduplicate_records(df, id_col), "distinct-rows")
        for df, id_col in zip(read_postings_and_entries(spark, data_dir), ROW_IDS)
    )
    base = ledger.monthly_base(
        postings, entries, read_table(spark, data_dir, "tariffs"), company
    )
    reported = reports.build_turnover_report(
        _load_monthly_base(spark, data_dir, company)
    )
    return reports.compute_overstatement(reported, reports.build_turnover_report(base))


def closing_checklist(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Run the three audit checks on all loaded postings and entries, with one row per check."""
    postings, entries = read_postings_and_entries(spark, data_dir)
    tariffs = read_table(spark, data_dir, "tariffs")
    return summarize_findings(
        reconcile_per_credit(postings, entries), entries, tariffs, company
    )


def closing_conclusions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company: str = COMPANY,
) -> DataFrame:
    """Check from raw files that all credits are booked, fees are correct and months are billed."""
    tariffs = read_table(spark, data_dir, "tariffs")
    return closing.run_conclusions(
        spark, data_dir, resolve_output_folder(spark, output_dir), tariffs, company
    )


def monthly_trial_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company: str = COMPANY,
) -> DataFrame:
    """Write a double-entry journal of postings and entries, and its monthly trial balance."""
    output_dir = resolve_output_folder(spark, output_dir)
    journal = double_entry.build_journal(
        *read_postings_and_entries(spark, data_dir), company
    )
    balance = double_entry.trial_balance(write_parquet(journal, output_dir, "journal"))
    return write_parquet(
        balance.orderBy(*double_entry.BALANCE_KEY), output_dir, "trial_balance"
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Aggregate volumes and active accounts, with subtotals over months and providers."""
    return reports.build_volume_cube(
        read_table(spark, data_dir, "register_entries"), company
    )


def late_entry_restatements(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Report how late-arriving entries restated each month's totals over time."""
    return reports.compute_restatements(
        read_table(spark, data_dir, "register_entries"), company
    )


def _load_monthly_base(spark: SparkSession, data_dir: str, company: str) -> DataFrame:
    tariffs = read_table(spark, data_dir, "tariffs")
    return ledger.monthly_base(
        *read_postings_and_entries(spark, data_dir), tariffs, company
    )
