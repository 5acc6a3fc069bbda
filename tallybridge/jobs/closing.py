"""End-to-end financial close job that builds all published datasets from raw input files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.jobs import intake
from tallybridge.operators import reports
from tallybridge.operators.fee_audit import audit_rates
from tallybridge.operators.findings import summarize_findings
from tallybridge.operators.ledger import (
    BASE_KEY,
    build_base_from_fees,
    fees_from_reconciliation,
)
from tallybridge.operators.reconciliation import (
    ROW_IDS,
    count_rows_per_credit,
    reconcile_per_credit,
    reconcile,
)
from tallybridge.plans.concurrency import run_concurrently
from tallybridge.plans.hot_keys import rows_at_most
from tallybridge.plans.joins import single_partition_if_small
from tallybridge.plans.storage import checkpoint_to_storage, staged
from tallybridge.sinks.datasets import write_csv, write_parquet
from tallybridge.sources.currencies import ISO_CURRENCIES
from tallybridge.sources.deliveries import (
    has_table,
    read_archives,
    read_register_exports,
)
from tallybridge.sources.register import register_text_from_files, scan_register_csv


def close_books(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tariffs: DataFrame,
    company: str,
    *,
    currencies: Collection[str] = ISO_CURRENCIES,
    banks: Collection[str] | None = None,
    strict: bool = False,
    large_register: bool = False,
) -> DataFrame:
    """Load, reconcile, audit and report, then return the published turnover report.

    ``input_dir`` contains statement archives and register exports, as raw files or as tables.
    Each dataset in ``output_dir`` is fully overwritten, so an interrupted job can safely be
    rerun. In addition to the outputs of ``merge_archives`` and ``load_entries``, this writes
    ``reconciliation``, ``fee_audit``, ``monthly_base``, ``turnover_report``, ``type_report`` and
    ``conclusions``.
    """
    is_nested = f"{output_dir}/".startswith(f"{input_dir.rstrip('/')}/")
    if is_nested and not has_table(spark, input_dir, "register_files"):
        raise ValueError(
            "write outside the input folder, or the next run would read the output"
        )
    loads = load_deliveries(spark, input_dir, currencies, large_register=large_register)
    postings, entries = _to_postings_and_entries(loads)
    n_records = sum(load.verdict["n_records"] for load in loads)

    def publish_reports(reconciliation: DataFrame) -> DataFrame:
        fees = fees_from_reconciliation(reconciliation)
        with rows_at_most(n_records):
            totals = build_base_from_fees(entries, fees, tariffs, company, banks)
        base = single_partition_if_small(checkpoint_to_storage(totals))
        return run_concurrently(
            spark,
            lambda: publish_turnover_report(base, output_dir),
            lambda: publish_type_report(base, output_dir),
            lambda: _write_monthly_base(base, output_dir),
        )[0]

    def reconcile_and_publish() -> DataFrame:
        with rows_at_most(n_records):
            pairs = staged(reconcile(postings, entries), "reconciliation")
        reconciliation = pairs.drop(*ROW_IDS)
        credits = count_rows_per_credit(pairs)
        return run_concurrently(
            spark,
            lambda: publish_reports(reconciliation),
            lambda: write_csv(reconciliation, output_dir, "reconciliation"),
            lambda: write_csv(
                audit_rates(reconciliation, tariffs), output_dir, "fee_audit"
            ),
            lambda: _write_conclusions(
                summarize_findings(credits, entries, tariffs, company), output_dir
            ),
        )[0]

    def publish_all() -> DataFrame:
        return run_concurrently(
            spark,
            reconcile_and_publish,
            lambda: intake.write_statements(postings, output_dir),
        )[0]

    return intake.run_with_validation_reports(
        loads, output_dir, publish_all, strict=strict
    )


def run_conclusions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tariffs: DataFrame,
    company: str,
) -> DataFrame:
    """Write only the ``conclusions`` and ``unreadable_members`` outputs of ``close_books``."""
    loads = load_deliveries(spark, input_dir)
    loads[0].report_unreadable(output_dir)
    postings, entries = _to_postings_and_entries(loads)
    credits = reconcile_per_credit(postings, entries)
    findings = checkpoint_to_storage(
        summarize_findings(credits, entries, tariffs, company)
    )
    _write_conclusions(findings, output_dir)
    return findings


def load_deliveries(
    spark: SparkSession,
    input_dir: str,
    currencies: Collection[str] = ISO_CURRENCIES,
    *,
    large_register: bool = False,
) -> list[intake.ValidatedLoad]:
    """Load and validate the statements and register in ``input_dir``.

    With ``large_register``, raw export files are split across tasks and can be of any size.
    """

    def read_register_text() -> DataFrame:
        if large_register and not has_table(spark, input_dir, "register_files"):
            return scan_register_csv(spark, input_dir)
        return register_text_from_files(read_register_exports(spark, input_dir))

    return run_concurrently(
        spark,
        lambda: intake.check_archives(read_archives(spark, input_dir), currencies),
        lambda: intake.check_register(read_register_text(), currencies),
    )


def publish_rows(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a reconciliation or fee audit as CSV without row ids; the result retains them."""
    df = checkpoint_to_storage(df)
    write_csv(df.drop(*ROW_IDS), output_dir, name)
    return df


def publish_monthly_base(base: DataFrame, output_dir: str) -> DataFrame:
    """Write the dashboard feed as sorted CSV and return it."""
    base = single_partition_if_small(checkpoint_to_storage(base))
    _write_monthly_base(base, output_dir)
    return base


def publish_turnover_report(base: DataFrame, output_dir: str) -> DataFrame:
    """Write the sorted turnover report and return the published dataset."""
    report = reports.build_turnover_report(base).orderBy(*reports.TURNOVER_KEY)
    return write_parquet(report, output_dir, "turnover_report")


def publish_type_report(base: DataFrame, output_dir: str) -> DataFrame:
    """Write the sorted breakdown by type and return the published dataset."""
    report = reports.build_breakdown(base).orderBy(*reports.BREAKDOWN_KEY)
    return write_parquet(report, output_dir, "type_report")


def _to_postings_and_entries(loads: list[intake.ValidatedLoad]) -> list[DataFrame]:
    """Return postings and entries with row ids derived from their position in the source files."""
    return [
        load.rows.withColumn(row_id, F.struct(*load.row_keys))
        for load, row_id in zip(loads, ROW_IDS)
    ]


def _write_monthly_base(base: DataFrame, output_dir: str) -> None:
    write_csv(base.orderBy(*BASE_KEY), output_dir, "monthly_base")


def _write_conclusions(findings: DataFrame, output_dir: str) -> None:
    sorted_df = findings.coalesce(1).sortWithinPartitions("question")
    formatted_df = sorted_df.withColumn(
        "failed_months", F.array_join("failed_months", " ")
    )
    write_csv(formatted_df, output_dir, "conclusions")
