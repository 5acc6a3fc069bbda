"""Report tests on small, hand-verifiable datasets. All payment data is synthetic."""

import random
from collections import defaultdict

import pytest

from tallybridge.queries import accounts, fees, reconciliation, reporting
from tallybridge.queries.defaults import COMPANY
from tests.support import (
    SECONDS_PER_DAY,
    assert_same_rows,
    entry,
    money,
    posting,
    to_sorted_tuples,
    write_tables,
)

TARIFF = {
    "bank": "North Bank",
    "currency": "USD",
    "price_per_month": money(10),
    "min_deposit": money(0),
    "payout_price": money("0.014"),
    "payin_price": money(0),
}
PAYOUT_FIELDS = {"operation_type": "outcome", "provider_name": None}
ACCOUNT_FEE_FIELDS = {"operation_type": "outcome", "provider_name": COMPANY}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, postings=(), entries=(), **tables):
        tables |= {
            "bank_postings": postings,
            "register_entries": entries,
            "tariffs": [TARIFF],
        }
        return query(spark, write_tables(tmp_path, **tables))

    return run_query


@pytest.mark.parametrize(
    ("movements", "expected"),
    [
        ([(0, 100), (10, 70), (60, -100), (70, -70)], (2, 2, 0, 0, 60.0, 60)),
        ([(0, -100), (0, 100)], (1, 1, 0, 0, 0.0, 0)),
        (
            [(0, 100), (5, -3), (3 * SECONDS_PER_DAY, -100)],
            (1, 1, 1, 0, 3.0 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY),
        ),
        ([(-9, -100), (0, 100), (20, 100), (30, -100)], (2, 1, 0, 100, 30.0, 30)),
        ([(0, 100), (1, -60), (2, -40)], (1, 0, 0, 100, None, None)),
    ],
    ids=["interleaved", "same second", "days late", "oldest first", "in parts"],
)
def test_sweep_timeliness(run, movements, expected):
    postings = [
        posting(i, time, max(amount, 0), max(-amount, 0))
        for i, (time, amount) in enumerate(movements)
    ]
    result_df = run(fees.sweep_timeliness, postings)
    assert to_sorted_tuples(result_df) == [("2024-01", "North Bank", "USD", *expected)]


def test_closing_checklist_passes_when_fee_equals_tariff(run):
    entries = [entry(1, 0, 100), entry(2, 0, 50, **ACCOUNT_FEE_FIELDS)]
    result_df = run(
        reporting.closing_checklist, [posting(1, 0, 100, commission="1.4")], entries
    )
    assert to_sorted_tuples(result_df.drop("conclusion")) == [
        ("credits_booked", "yes", 1, 0, 0, 0, []),
        ("fees_right", "yes", 1, 0, 0, 1, []),
        ("months_billed", "yes", 1, 0, 0, 0, []),
    ]


def test_closing_checklist_marks_unverifiable_checks_as_unknown(run):
    assert to_sorted_tuples(
        run(reporting.closing_checklist, [posting(1, 0, 100)]).drop("conclusion")
    ) == [
        ("credits_booked", "no", 1, 1, 0, 0, ["2024-01"]),
        ("fees_right", "unknown", 1, 0, 1, 0, []),
        ("months_billed", "unknown", 0, 0, 0, 0, []),
    ]


def test_bridge_reconciles_bank_total_to_register_total(run):
    postings = [posting(1, 0, 100), posting(2, 0, 100), posting(3, 5, 30)]
    entries = [
        entry(1, 0, 100),
        entry(2, 6, 30),
        entry(3, 9, 8),
        entry(4, 9, 500, **PAYOUT_FIELDS),
    ]
    result_df = run(reconciliation.reconciliation_bridge, postings, entries)
    assert to_sorted_tuples(result_df) == [
        ("2024-01", "North Bank", "USD", 230, 130, 38, 138)
    ]


def test_one_duplicate_on_each_side_inflates_turnover_eightfold(run):
    postings = [posting(i, 0, 100, commission=2, transaction_id="s") for i in (1, 2)]
    entries = [entry(i, 0, 100, transaction_id="r") for i in (1, 2)]
    result_df = run(reporting.turnover_without_copies, postings, entries)
    assert to_sorted_tuples(result_df) == [
        ("2024-01", "USD", 100, 12, 88, 700, 14, 686)
    ]


def test_unbooked_deposit_remains_in_suspense_account(spark, tmp_path):
    postings = [posting(1, "2024-01-05", 100), posting(2, "2024-01-06", 30)]
    postings += [posting(3, "2024-03-01", -5), posting(4, None, 999)]
    entries = [
        entry(1, "2024-01-05", 100, commission=7),
        entry(2, "2024-03-02", 40, 1, **PAYOUT_FIELDS),
    ]
    data_dir = write_tables(
        tmp_path / "in", bank_postings=postings, register_entries=entries
    )
    trial_balance_df = reporting.monthly_trial_balance(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(trial_balance_df.drop("currency")) == [
        ("bank", "2024-01", 0, 130, 0, 130),
        ("bank", "2024-02", 130, 0, 0, 130),
        ("bank", "2024-03", 130, 0, 5, 125),
        ("clients", "2024-01", 0, 0, 100, -100),
        ("clients", "2024-02", -100, 0, 0, -100),
        ("clients", "2024-03", -100, 41, 0, -59),
        ("commissions", "2024-03", 0, 0, 1, -1),
        ("pool", "2024-03", 0, 0, 40, -40),
        ("suspense", "2024-01", 0, 100, 130, -30),
        ("suspense", "2024-02", -30, 0, 0, -30),
        ("suspense", "2024-03", -30, 5, 0, -25),
    ]
    reversal_df = spark.read.parquet(str(tmp_path / "journal")).filter("posting_id = 3")
    journal_lines_df = reversal_df.select("ledger_account", "debit", "credit")
    assert to_sorted_tuples(journal_lines_df) == [("bank", 0, 5), ("suspense", 5, 0)]


def test_double_payouts_form_chains_and_amended_orders_count_once(run):
    def make_order(payout_id, time, amount=50, **overrides):
        return {
            **entry(payout_id, time, amount, **PAYOUT_FIELDS),
            "payout_id": payout_id,
            **overrides,
        }

    orders = [
        make_order(1, 0),
        make_order(2, 0),
        make_order(3, 3 * SECONDS_PER_DAY),
        make_order(4, 5 * SECONDS_PER_DAY + 0.5),
    ]
    orders += [
        make_order(5, 9 * SECONDS_PER_DAY),
        make_order(6, 9 * SECONDS_PER_DAY),
        make_order(7, 9 * SECONDS_PER_DAY, 51, transaction_id="r6"),
    ]
    result_df = run(accounts.suspected_double_payouts, payout_orders=orders)
    assert to_sorted_tuples(result_df.select("payout_id", *result_df.columns[6:])) == [
        (2, 1, 0, 1, 1),
        (3, 2, 3 * SECONDS_PER_DAY, 2, 1),
        (4, 3, 2 * SECONDS_PER_DAY, 1, 1),
    ]


def test_reversal_matches_latest_unreversed_deposit(run):
    postings = [
        posting(1, 0, 100),
        posting(2, 10, 100),
        posting(3, 10, 100, transaction_id="s2"),
    ]
    postings += [
        posting(4, 10, -100),
        posting(5, 99 * SECONDS_PER_DAY, -100),
        posting(6, 100 * SECONDS_PER_DAY, -100),
    ]
    result_df = run(
        reconciliation.reversed_deposits, postings, [entry(8, 0, 100), entry(9, 0, 100)]
    )
    assert to_sorted_tuples(
        result_df.drop("client_name", "provider_name", "currency")
    ) == [
        (4, 100, 2, None, "unbooked"),
        (5, 100, 1, 8, "booked"),
        (6, 100, None, None, "no_deposit"),
    ]


def test_reversals_match_lifo_reference_implementation(run, any_slicing):
    rng = random.Random(0)
    postings = [
        posting(
            posting_id,
            rng.choice([*range(60), None]),
            rng.choice([5, 5, -5, -5, 7, -7, 0, None]),
            transaction_id=rng.choice(["a", "b", "", None]),
            client_name=rng.choice(["Acme", "Acme", "", None]),
        )
        for posting_id in range(1_500)
    ]
    deduplicated = {}
    for row in postings:
        if row["datetime"] and row["credit"] and row["client_name"] is not None:
            key_fields = row["datetime"], row["credit"], row["client_name"]
            deduplicated.setdefault(
                (*key_fields, row["transaction_id"] or row["posting_id"]), row
            )

    unreversed_deposits = defaultdict(list)
    expected = []
    for row in sorted(
        deduplicated.values(), key=lambda r: (r["datetime"], r["credit"] < 0)
    ):
        stack = unreversed_deposits[row["client_name"], abs(row["credit"])]
        if row["credit"] > 0:
            stack.append(row["posting_id"])
        else:
            expected.append((row["posting_id"], stack.pop() if stack else None))
    result_df = run(reconciliation.reversed_deposits, postings)
    assert_same_rows(result_df.select("reversal_id", "deposit_id"), expected)


def test_dashboard_cube_counts_distinct_accounts_per_subtotal(run):
    entries = [entry(1, 0, 100), entry(1, 0, 100), entry(2, 0, 30, 1, **PAYOUT_FIELDS)]
    entries += [
        entry(3, 31 * SECONDS_PER_DAY, 50),
        entry(4, 31 * SECONDS_PER_DAY, 9, 2, **ACCOUNT_FEE_FIELDS),
    ]
    entries += [
        entry(5, 31 * SECONDS_PER_DAY, 7, account_name="Bolt_USD"),
        entry(6, 0, 5, currency="EUR"),
    ]
    assert to_sorted_tuples(run(reporting.dashboard_cube, entries=entries)) == [
        ("EUR", "all", None, None, 1, 1, 5, 0, 0),
        ("EUR", "month", "2024-01", None, 1, 1, 5, 0, 0),
        ("EUR", "month_provider", "2024-01", "North Bank", 1, 1, 5, 0, 0),
        ("EUR", "provider", None, "North Bank", 1, 1, 5, 0, 0),
        ("USD", "all", None, None, 6, 2, 257, 30, 3),
        ("USD", "month", "2024-01", None, 3, 1, 200, 30, 1),
        ("USD", "month", "2024-02", None, 3, 2, 57, 0, 2),
        ("USD", "month_provider", "2024-01", "North Bank", 2, 1, 200, 0, 0),
        ("USD", "month_provider", "2024-01", "nan", 1, 1, 0, 30, 1),
        ("USD", "month_provider", "2024-02", "North Bank", 2, 2, 57, 0, 0),
        ("USD", "month_provider", "2024-02", COMPANY, 1, 1, 0, 0, 2),
        ("USD", "provider", None, "North Bank", 4, 2, 257, 0, 0),
        ("USD", "provider", None, COMPANY, 1, 1, 0, 0, 2),
        ("USD", "provider", None, "nan", 1, 1, 0, 30, 1),
    ]


@pytest.mark.parametrize(
    ("names", "n_accounts"),
    [([None, None], 0), ([None, ""], 1), (["Acme_USD", "acme_USD"], 2)],
    ids=["missing", "empty", "other case"],
)
def test_dashboard_cube_keeps_entries_with_null_account_or_amount(
    run, names, n_accounts
):
    entries = [
        entry(1, 0, 100, account_name=names[0], provider_name=None),
        entry(2, 0, None, None, account_name=names[1], provider_name="nan"),
        entry(3, None, 5, account_name="Undated_USD"),
        entry(4, 0, 5, currency=None),
    ]
    assert to_sorted_tuples(run(reporting.dashboard_cube, entries=entries)) == [
        ("USD", "all", None, None, 2, n_accounts, 100, 0, 0),
        ("USD", "month", "2024-01", None, 2, n_accounts, 100, 0, 0),
        ("USD", "month_provider", "2024-01", "nan", 2, n_accounts, 100, 0, 0),
        ("USD", "provider", None, "nan", 2, n_accounts, 100, 0, 0),
    ]
