"""Test that every query expressible in plain SQL returns the same rows as its reference SQL."""

import pytest

from tallybridge.queries import (
    accounts_sql,
    breaks_sql,
    fees_sql,
    history_sql,
    intake_sql,
    reconciliation_sql,
    reporting_sql,
    screening_sql,
    streams_sql,
)
from tallybridge.queries.catalog import all_queries
from tests.support import assert_same_rows, run_duckdb_sql

QUERIES = all_queries()
REFERENCE_SQL = {
    "classify_ledger": reporting_sql.CLASSIFY_LEDGER,
    "monthly_provider_base": reporting_sql.MONTHLY_PROVIDER_BASE,
    "monthly_turnover_report": reporting_sql.MONTHLY_TURNOVER_REPORT,
    "monthly_type_report": reporting_sql.MONTHLY_TYPE_REPORT,
    "monthly_type_report_complete": reporting_sql.MONTHLY_TYPE_REPORT_COMPLETE,
    "turnover_trend": reporting_sql.TURNOVER_TREND,
    "turnover_without_copies": reporting_sql.TURNOVER_WITHOUT_COPIES,
    "closing_checklist": reporting_sql.CLOSING_CHECKLIST,
    "monthly_trial_balance": reporting_sql.MONTHLY_TRIAL_BALANCE,
    "dashboard_cube": reporting_sql.DASHBOARD_CUBE,
    "late_entry_restatements": reporting_sql.LATE_ENTRY_RESTATEMENTS,
    "validate_statements": intake_sql.VALIDATE_STATEMENTS,
    "quarantine_statement_records": intake_sql.QUARANTINE_STATEMENT_RECORDS,
    "normalize_statement_layouts": intake_sql.NORMALIZE_STATEMENT_LAYOUTS,
    "repeated_deliveries": intake_sql.REPEATED_DELIVERIES,
    "reconcile_register": reconciliation_sql.RECONCILE_REGISTER,
    "reconcile_one_to_one": reconciliation_sql.RECONCILE_ONE_TO_ONE,
    "reconcile_nearest_time": reconciliation_sql.RECONCILE_NEAREST_TIME,
    "unbacked_register_income": reconciliation_sql.UNBACKED_REGISTER_INCOME,
    "register_coverage": reconciliation_sql.REGISTER_COVERAGE,
    "unmatched_credit_aging": reconciliation_sql.UNMATCHED_CREDIT_AGING,
    "daily_control_totals": reconciliation_sql.DAILY_CONTROL_TOTALS,
    "open_items_by_day": reconciliation_sql.OPEN_ITEMS_BY_DAY,
    "match_fanout_report": reconciliation_sql.MATCH_FANOUT_REPORT,
    "statement_day_gaps": reconciliation_sql.STATEMENT_DAY_GAPS,
    "reconciliation_bridge": reconciliation_sql.RECONCILIATION_BRIDGE,
    "reconciliation_break_reasons": breaks_sql.RECONCILIATION_BREAK_REASONS,
    "split_deposit_matches": breaks_sql.SPLIT_DEPOSIT_MATCHES,
    "match_leftovers_closest_first": breaks_sql.MATCH_LEFTOVERS_CLOSEST_FIRST,
    "ambiguous_match_groups": breaks_sql.AMBIGUOUS_MATCH_GROUPS,
    "client_name_clusters": breaks_sql.CLIENT_NAME_CLUSTERS,
    "transfer_sweep_fees": fees_sql.TRANSFER_SWEEP_FEES,
    "sweep_timeliness": fees_sql.SWEEP_TIMELINESS,
    "audit_commissions": fees_sql.AUDIT_COMMISSIONS,
    "audit_commissions_tolerant": fees_sql.AUDIT_COMMISSIONS_TOLERANT,
    "fee_discrepancy_summary": fees_sql.FEE_DISCREPANCY_SUMMARY,
    "bank_overcharge_claims": fees_sql.BANK_OVERCHARGE_CLAIMS,
    "unreported_bank_fees": fees_sql.UNREPORTED_BANK_FEES,
    "charged_rate_periods": fees_sql.CHARGED_RATE_PERIODS,
    "tariff_coverage_gaps": fees_sql.TARIFF_COVERAGE_GAPS,
    "min_deposit_breaches": fees_sql.MIN_DEPOSIT_BREACHES,
    "reprice_at_other_banks": fees_sql.REPRICE_AT_OTHER_BANKS,
    "audit_payout_commissions": fees_sql.AUDIT_PAYOUT_COMMISSIONS,
    "unpaid_account_fees": fees_sql.UNPAID_ACCOUNT_FEES,
    "missing_service_months": fees_sql.MISSING_SERVICE_MONTHS,
    "running_account_balances": accounts_sql.RUNNING_ACCOUNT_BALANCES,
    "daily_cash_position": accounts_sql.DAILY_CASH_POSITION,
    "client_monthly_statements": accounts_sql.CLIENT_MONTHLY_STATEMENTS,
    "overdraft_spells": accounts_sql.OVERDRAFT_SPELLS,
    "fifo_payout_funding": accounts_sql.FIFO_PAYOUT_FUNDING,
    "client_profitability": accounts_sql.CLIENT_PROFITABILITY,
    "top_clients": accounts_sql.TOP_CLIENTS,
    "suspected_double_payouts": accounts_sql.SUSPECTED_DOUBLE_PAYOUTS,
    "duplicate_postings": history_sql.DUPLICATE_POSTINGS,
    "register_version_history": history_sql.REGISTER_VERSION_HISTORY,
    "upsert_bank_postings": history_sql.UPSERT_BANK_POSTINGS,
    "refresh_monthly_base": history_sql.REFRESH_MONTHLY_BASE,
    "stream_dedup_postings": streams_sql.STREAM_DEDUP_POSTINGS,
    "stream_fee_alerts": streams_sql.STREAM_FEE_ALERTS,
    "stream_daily_turnover": streams_sql.STREAM_DAILY_TURNOVER,
    "stream_fee_transfer": streams_sql.STREAM_FEE_TRANSFER,
    "stream_reconciliation": streams_sql.STREAM_RECONCILIATION,
    "monetary_unit_sample": screening_sql.MONETARY_UNIT_SAMPLE,
    "unusual_deposits": screening_sql.UNUSUAL_DEPOSITS,
}

# Expected row counts for queries that return check results even when the input is empty.
VERDICTS = {"closing_checklist": 3, "closing_conclusions": 3, "validation_log": 2}


def assert_matches_reference_sql(spark, data_dir, name):
    actual_df = QUERIES[name](spark, data_dir)
    expected = run_duckdb_sql(data_dir, REFERENCE_SQL[name])
    assert actual_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_hot_key_splitting_preserves_results(spark, tangled_dir, tiny_slices, name):
    assert_matches_reference_sql(spark, tangled_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_except_check_results(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == VERDICTS.get(name, 0)
