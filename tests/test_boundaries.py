"""Boundary value tests with manually calculated expected results."""

from tallybridge.operators import balances, billing, controls, selection, splits
from tallybridge.operators.matching import find_unmatched_items
from tallybridge.sources.tariffs import TariffTerms, build_provider_tariff
from tests.support import (
    SECONDS_PER_DAY,
    assert_same_rows,
    at,
    create_postings_and_entries,
    entry,
    create_df,
    posting,
)

PAYOUT_FIELDS = {"operation_type": "outcome", "provider_name": None}


def test_age_bucket_upper_bound_is_inclusive(spark):
    ages = [0, 30, 31, 60, 61, 90, 91]
    postings = [posting(age, -age * SECONDS_PER_DAY, credit=1) for age in ages] + [
        posting(-1, None, credit=1)
    ]
    aging = controls.credit_aging(*create_postings_and_entries(spark, postings, []))
    expected = {"0-30": 2, "31-60": 2, "61-90": 2, "over 90": 1, "undated": 1}
    assert_same_rows(aging.select("age_bucket", "n_credits"), expected.items())


def test_split_deposit_15_minute_window_is_inclusive(spark):
    entries = [
        entry(1, -901, 30),
        entry(2, -900, 30),
        entry(3, 900, 70),
        entry(4, 900.5, 70),
    ]
    unmatched_items = find_unmatched_items(
        *create_postings_and_entries(spark, [posting(9, 0, credit=100)], entries)
    )
    assert_same_rows(splits.find_split_deposits(unmatched_items), [(9, 2, 3, 1)])


def test_commission_half_cent_tolerance_is_inclusive(spark):
    commissions = ["1.994999", "1.995", "2.005", "2.005001", None]
    rows = [
        entry(i, 0, 100, commission, **PAYOUT_FIELDS)
        for i, commission in enumerate(commissions)
    ]
    tariffs = build_provider_tariff(spark, "Us", [TariffTerms("USD", 0, 0, "0.02")])
    entries = create_df(spark, "register_entries", rows)
    discrepancies = billing.faulty_payout_commissions(entries, tariffs, "Us")
    expected = [(0, "under"), (3, "over"), (4, "under")]
    assert_same_rows(discrepancies.select("entry_id", "finding"), expected)


def test_funding_in_same_second_as_payout_is_not_an_advance(spark):
    rows = [
        entry(1, 0, 100, **PAYOUT_FIELDS),
        entry(2, 0, 60),
        entry(3, 1, 40),
        entry(4, 2, 5, **PAYOUT_FIELDS),
    ]
    entries = create_df(spark, "register_entries", rows)
    expected = [(1, 2, 60, False), (1, 3, 40, True), (4, None, 5, True)]
    assert_same_rows(balances.fifo_funding(entries), expected)

    overdraft_periods = balances.overdrafts(entries).select(
        "started_at", "ended_at", "lowest_balance"
    )
    assert_same_rows(overdraft_periods, [(at(0), at(1), -100), (at(2), None, -5)])


def test_sample_point_on_credit_boundary_selects_first_credit(spark):
    rows = [
        posting(1, credit=1),
        posting(2, credit="1.999999"),
        posting(3, credit="197.000001"),
    ]
    sample = selection.sample_by_value(create_df(spark, "bank_postings", rows))
    assert_same_rows(sample.select("posting_id", "n_hits"), [(1, 1), (3, 99)])
