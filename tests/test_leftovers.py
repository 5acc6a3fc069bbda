"""Test pairing and settlement of unmatched items against brute-force results and invariants."""

import random
import re
from collections import defaultdict
from unittest.mock import Mock

import pytest

from tallybridge.operators import pairing, splits
from tallybridge.operators.matching import find_unmatched_items
from tallybridge.operators.names import cluster_client_names
from tallybridge.operators.settlement import EVIDENCE, find_settlements
from tallybridge.operators.splits import find_split_deposits
from tallybridge.queries import breaks, breaks_sql
from tallybridge.sources.tables import read_postings_and_entries
from tests.support import (
    SECONDS_PER_DAY,
    assert_same_rows,
    create_postings_and_entries,
    entry,
    money,
    run_duckdb_sql,
    posting,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)

MAX_TIME_GAP = 10


def match_greedily(items):
    credits = [(ts, item_id) for _, ts, is_credit, item_id in items if is_credit]
    entries = [(ts, item_id) for _, ts, is_credit, item_id in items if not is_credit]
    candidate_pairs = sorted(
        (abs(e_ts - c_ts), c_id, e_id, e_ts - c_ts)
        for c_ts, c_id in credits
        for e_ts, e_id in entries
    )
    matched_credits, matched_entries = set(), set()
    for gap, credit_id, entry_id, lag in candidate_pairs:
        if (
            gap <= MAX_TIME_GAP
            and credit_id not in matched_credits
            and entry_id not in matched_entries
        ):
            matched_credits.add(credit_id)
            matched_entries.add(entry_id)
            yield credit_id, entry_id, lag


def generate_timelines(rng):
    """Yield lists of (time, is_credit) tuples, each ordered by item ID."""
    chain = [(3 * i, i % 2 == 0) for i in range(70)]
    yield chain
    yield chain[::-1]
    yield [(0, True)] * 50 + [(4, False)] * 45
    yield rng.sample([(0, True)] * 9 + [(-2, False)] * 5 + [(2, False)] * 5, 19)
    yield [(-2, False), (0, True), *[(2, False)] * 30]
    for _ in range(40):
        base_items = [(rng.randrange(16), rng.random() < 0.5) for _ in range(6)]
        timeline = [
            item for item in base_items for _ in range(rng.choice([1, 1, 4, 12]))
        ]
        yield rng.sample(timeline, len(timeline))
    for _ in range(80):
        time_span, credit_ratio = rng.choice([4, 12, 40, 150, 600]), rng.choice(
            [0.1, 0.3, 0.5, 0.5, 0.9]
        )
        yield [
            (rng.randrange(time_span), rng.random() < credit_ratio)
            for _ in range(rng.randrange(1, 70))
        ]


def assert_paired_greedily(spark, timelines, max_depth):
    timelines = [
        [
            (timeline_id, ts, is_credit, 1_000 * timeline_id + i)
            for i, (ts, is_credit) in enumerate(timeline)
        ]
        for timeline_id, timeline in enumerate(timelines)
    ]
    schema = "line int, at long, is_credit boolean, item_id long"
    items_df = spark.createDataFrame(
        [item for timeline in timelines for item in timeline], schema
    )
    expected = [pair for timeline in timelines for pair in match_greedily(timeline)]
    assert_same_rows(
        pairing.pair_by_nearest_time(items_df, ["line"], MAX_TIME_GAP, max_depth),
        expected,
    )


@pytest.mark.parametrize("max_depth", [2, 5, 1_000])
def test_nearest_time_pairing_matches_greedy_reference(spark, max_depth):
    assert_paired_greedily(
        spark, generate_timelines(random.Random(max_depth)), max_depth
    )


def test_heavily_duplicated_items_are_paired_in_few_passes(
    spark, any_slicing, monkeypatch
):
    rng = random.Random(0)
    duplicate_credits = [(0, True)] * 300
    random_items = [(rng.randrange(-9, 10), rng.random() < 0.01) for _ in range(400)]
    item_batches = ([(3, False)] * 250, [(-3, False), (3, False)] * 200, random_items)
    staged_spy = Mock(wraps=pairing.staged)
    monkeypatch.setattr(pairing, "staged", staged_spy)
    timelines = [
        rng.sample(duplicate_credits + batch, len(duplicate_credits + batch))
        for batch in item_batches
    ]
    assert_paired_greedily(spark, timelines, max_depth=5)
    assert staged_spy.call_count <= 5


@pytest.mark.parametrize("tile_points", [1, 10, 10_000])
@pytest.mark.parametrize("unit", ["0.000001", "2.5", "3000000000000.000001"])
def test_split_deposits_match_brute_force_for_any_tile_size(
    spark, tmp_path, tile_points, unit
):
    rng = random.Random(tile_points)

    def generate_rows(row_factory, offset_seconds, max_units):
        timestamps = [
            rng.randrange(-8, 9) * 300 + rng.choice([0, offset_seconds, offset_seconds])
            for _ in range(150)
        ]
        return [
            row_factory(i, ts, rng.randrange(max_units) * money(unit))
            for i, ts in enumerate(timestamps)
        ]

    tables = {
        "bank_postings": generate_rows(posting, 1, 30),
        "register_entries": generate_rows(entry, -1, 12),
    }
    data_dir = write_tables(tmp_path, **tables)
    actual_df = find_split_deposits(
        find_unmatched_items(*read_postings_and_entries(spark, data_dir)),
        tile_points=tile_points,
    )
    expected = run_duckdb_sql(data_dir, breaks_sql.SPLIT_DEPOSIT_MATCHES)
    assert expected.num_rows > 50
    assert_same_rows(actual_df, expected)


def test_unambiguous_matches_bypass_python_udfs(spark, monkeypatch):
    monkeypatch.delattr(pairing, "_pair_in_blocks")
    monkeypatch.delattr(splits, "_search_tiles")
    timelines = [
        [(0, True), (3, False)],
        [(0, True), (0, False), (7, False), (9, True), (99, True)],
    ]
    assert_paired_greedily(spark, timelines, max_depth=5)
    unmatched_df = find_unmatched_items(
        *create_postings_and_entries(
            spark, [posting(1, 0, 100)], [entry(3, 1, 60), entry(2, 2, 40)]
        )
    )
    assert to_sorted_tuples(find_split_deposits(unmatched_df)) == [(1, 2, 3, 1)]


def collect_settled_groups(spark, postings, entries, **options):
    groups = defaultdict(list)
    for row in find_settlements(
        *create_postings_and_entries(spark, postings, entries), **options
    ).collect():
        groups[row.settlement_id, row.evidence].append(row.item_id)
    return sorted((sorted(ids), evidence) for (_, evidence), ids in groups.items())


def test_settlements_balance_and_use_each_item_at_most_once(
    spark, data_dir, any_slicing
):
    open_items = {
        ("bank" if row.is_credit else "register", row.item_id): row
        for row in find_unmatched_items(
            *read_postings_and_entries(spark, data_dir)
        ).collect()
    }
    payment_numbers = {
        (side, row[id_col]): set(re.findall("[0-9]{4,}", row[text_col] or ""))
        for side, table, id_col, text_col in (
            ("bank", "bank_postings", "posting_id", "description"),
            ("register", "register_entries", "entry_id", "commentary"),
        )
        for row in read_table_rows(data_dir, table)
    }
    n_unmatched = len(open_items)
    groups = defaultdict(list)
    for row in breaks.settle_many_to_many(spark, data_dir).collect():
        assert open_items.pop((row.side, row.item_id)).amount == row.amount
        groups[row.settlement_id].append(row)

    for settlement_id, rows in groups.items():
        credits = [row for row in rows if row.side == "bank"]
        entries = [row for row in rows if row.side == "register"]
        total = sum(row.amount for row in credits)
        assert total == sum(row.amount for row in entries) > 0
        assert settlement_id == min(row.item_id for row in credits)
        assert len({(row.client_name, row.currency) for row in rows}) == 1
        summaries = {(row.n_credits, row.n_entries, row.total) for row in rows}
        assert summaries == {(len(credits), len(entries), total)}
        bank_numbers, register_numbers = (
            set().union(*[payment_numbers[row.side, row.item_id] for row in side_rows])
            for side_rows in (credits, entries)
        )
        assert bank_numbers <= register_numbers or register_numbers <= bank_numbers

    # Items with the same client, currency and amount may stay open on both sides only if
    # they all contain a payment number.
    items_by_match_key = defaultdict(list)
    for item_key, row in open_items.items():
        if None not in (row.client_name, row.currency, row.amount):
            items_by_match_key[row.client_name, row.currency, row.amount].append(
                item_key
            )
    for item_keys in items_by_match_key.values():
        assert len({side for side, _ in item_keys}) == 1 or all(
            payment_numbers[item_key] for item_key in item_keys
        )
    assert len(open_items) < 0.6 * n_unmatched


def test_settles_large_many_to_many_group(spark, any_slicing):
    postings = [
        posting(1, -SECONDS_PER_DAY, 7),
        posting(2, 0, "12525.01"),
        posting(3, 1, "112724.99"),
    ]
    entries = [entry(100 + i, 10 + i, i) for i in range(1, 501)]
    assert collect_settled_groups(spark, postings, entries) == [
        ([2, 3, *range(101, 601)], "same_burst")
    ]


def test_settles_group_with_thousands_of_items(spark):
    entries = [entry(1 + i, i, i) for i in range(1, 5_001)]
    expected = [(list(range(1, 5_002)), "same_burst")]
    assert (
        collect_settled_groups(spark, [posting(1, 0, 5_000 * 5_001 // 2)], entries)
        == expected
    )


def test_settles_large_group_among_unrelated_entries(spark):
    split_entries = [entry(100 + i, 2 * i, "20.01") for i in range(200)]
    unrelated_entries = [entry(500 + i, 20 * i + 1, 5_000 + i) for i in range(20)]
    expected = [([1, *range(100, 300)], "same_burst")]
    assert (
        collect_settled_groups(
            spark, [posting(1, 0, 4_002)], split_entries + unrelated_entries
        )
        == expected
    )


def test_settles_split_deposit_after_many_unrelated_credits(spark):
    postings, entries, expected = [], [], []
    for n in (2_045, 2_046, 2_047):
        base_id, client = 10_000 * n, f"Client {n}"
        postings += [
            posting(base_id + i, i, "7.001", client_name=client) for i in range(n)
        ]
        postings.append(posting(base_id + n, n, 100, client_name=client))
        for offset, amount in ((1, 60), (2, 40)):
            entries.append(
                entry(
                    base_id + n + offset,
                    n + offset,
                    amount,
                    account_name=f"{client}_USD",
                )
            )
        expected.append(([base_id + n, base_id + n + 1, base_id + n + 2], "same_burst"))
    assert collect_settled_groups(spark, postings, entries) == expected


def test_split_deposits_in_one_long_burst_settle_separately(spark, any_slicing):
    postings = [posting(3 * i, 3 * i, 100 + i // 300) for i in range(683)]
    entries = [entry(3 * i + 1, 3 * i + 1, 60 + i // 300) for i in range(683)]
    entries += [entry(3 * i + 2, 3 * i + 2, 40) for i in range(683)]
    expected = [([3 * i, 3 * i + 1, 3 * i + 2], "same_burst") for i in range(683)]
    assert (
        collect_settled_groups(spark, postings, entries, evidence=["same_burst"])
        == expected
    )


def test_settlements_are_invariant_to_amount_scaling(spark):
    def settle_with_unit(unit):
        rng = random.Random(0)
        postings, entries = (
            [
                row_factory(i, 7 * i + offset, rng.randrange(1, 12) * money(unit))
                for i in ids
            ]
            for row_factory, offset, ids in (
                (posting, 0, range(0, 300, 2)),
                (entry, 1, range(1, 300, 2)),
            )
        )
        return collect_settled_groups(spark, postings, entries)

    baseline_groups = settle_with_unit("0.000001")
    assert baseline_groups == settle_with_unit("2000000.000001")
    assert max(len(ids) for ids, _ in baseline_groups) > 2


def test_interleaved_groups_settle_separately(spark):
    postings = [posting(1, 0, 100), posting(2, 1, "70.07"), posting(3, 2, "999.99")]
    amounts = [60, "30.03", 40, 5000, "40.04", *[f"{i}.000001" for i in range(1, 41)]]
    entries = [entry(11 + i, 10 + i, amount) for i, amount in enumerate(amounts)]
    expected = [([1, 11, 13], "two_parts"), ([2, 12, 15], "two_parts")]
    assert collect_settled_groups(spark, postings, entries) == expected


def test_interleaved_groups_are_separated_by_least_frequent_payment_number(spark):
    postings = [
        posting(1, 0, 100, description="2024 invoice 57170"),
        posting(2, 1, "70.07", description="2024 invoice 57171"),
        posting(3, 2, "999.99"),
    ]
    entry_specs = [
        (60, 57170),
        ("30.03", 57171),
        (40, 57170),
        (5000, ""),
        ("40.04", 57171),
    ]
    entries = [
        entry(11 + i, 10 + i, amount, commentary=f"2024 invoice {invoice_number}")
        for i, (amount, invoice_number) in enumerate(entry_specs)
    ]
    expected = [([1, 11, 13], "payment_number"), ([2, 12, 15], "payment_number")]
    assert collect_settled_groups(spark, postings, entries) == expected


def test_coincidental_amount_matches_are_not_settled(spark):
    postings = [
        posting(1, 0, 100, description="2024 invoice 1111"),
        posting(2, None, 9),
    ]
    entries = [entry(11, 5, 100, commentary="2024 invoice 2222")]
    assert (
        collect_settled_groups(
            spark, postings, [*entries, entry(12, None, 4), entry(13, None, 5)]
        )
        == []
    )


def test_evidence_rules_apply_in_priority_order_and_can_be_disabled(spark):
    postings = [
        posting(1, 0, 100, description="invoice 7001"),
        posting(2, 10 * SECONDS_PER_DAY, 100),
        posting(3, 20 * SECONDS_PER_DAY, 9),
    ]
    entries = [
        entry(11, 5, 100),
        entry(12, SECONDS_PER_DAY, 30, commentary="part of 7001"),
        entry(13, 2 * SECONDS_PER_DAY, 70, commentary="rest of 7001"),
        entry(14, 30 * SECONDS_PER_DAY, 4),
        entry(15, None, 5),
    ]
    expected = [
        ([1, 12, 13], "payment_number"),
        ([2, 11], "equal_amount"),
        ([3, 14, 15], "total_only"),
    ]
    assert (
        collect_settled_groups(
            spark, postings, entries, evidence=[*EVIDENCE, "total_only"]
        )
        == expected
    )
    assert (
        collect_settled_groups(spark, postings, entries, evidence=["payment_number"])
        == expected[:1]
    )


@pytest.mark.parametrize("padding", ["", "x" * 59, "x" * 3_000])
def test_client_names_are_linked_only_within_edit_distance_one(spark, padding):
    clusters = [["abcd", "abcd", "abce", "abcef", "ABCEF ", "bcef"], ["wxyz"], ["wyxz"]]
    clusters += [["é", "e\u0301"]]
    names = [
        name.replace(name.strip(), name.strip() + padding)
        for cluster in clusters
        for name in cluster
    ]
    postings = [posting(i, client_name=name) for i, name in enumerate(names)]
    actual_df = cluster_client_names(
        *create_postings_and_entries(spark, postings, [])
    ).select("canonical_name", "n_spellings")
    expected = [("abcd", 5), ("e\u0301", 2), ("wxyz", 1), ("wyxz", 1)]
    assert to_sorted_tuples(actual_df.distinct()) == [
        (name + padding, size) for name, size in expected
    ]
