"""Many-to-many settlement of a client's unmatched credits against entries with the same total.

Given enough amounts, some subsets always balance by coincidence. Groups are therefore formed by
rules that hold at any scale rather than by a subset-sum search. Each settlement records its rule:

``payment_number``  a balanced run among items assigned the same payment number
``same_burst``      a balanced run among items that were booked within minutes of one another
``two_parts``       the only pair of entries near a credit that sums to it, adjacent or not
``equal_amount``    one credit and one entry of the same amount, closest in time first
``total_only``      a balanced run over any time span; weak evidence, so it is opt-in

A *balanced run* is a sequence of consecutive items whose credits and entries net to zero. A group
is *contradictory*, and never settled, if each side references a number that the other does not.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.nulls import all_not_null, is_true
from tallybridge.functions.text import extract_payment_numbers
from tallybridge.functions.times import MICROS_PER_SECOND, to_epoch_micros
from tallybridge.operators.cases import TIMELINE_ORDER, side_name
from tallybridge.operators.matching import MATCH_KEY, find_unmatched_items
from tallybridge.operators.pairing import explode_link_endpoints, pair_by_nearest_time
from tallybridge.operators.splits import find_split_deposits
from tallybridge.plans.joins import lookup_join
from tallybridge.plans.sequences import (
    next_non_null,
    group_aggregate,
    group_count,
    previous_non_null,
    running_count,
    running_max,
    running_sum,
    build_sequences,
)
from tallybridge.plans.storage import checkpoint_to_storage, staged
from tallybridge.schemas import TOTAL

EVIDENCE = ("payment_number", "same_burst", "two_parts", "equal_amount")

_CLIENT_KEY = ("client_name", "currency")
_ITEM_KEY = ("is_credit", "item_id")

# The sentinel sorts undated items after every real timestamp, but within _UNBOUNDED_GAP of them.
_UNDATED_SENTINEL = 2**61
_UNBOUNDED_GAP = 2**62


def find_settlements(
    postings: DataFrame,
    entries: DataFrame,
    evidence: Sequence[str] = EVIDENCE,
    burst_seconds: int = 900,
) -> DataFrame:
    """Group unmatched items into settlements and return one row per settled item.

    Each item is settled at most once, and each side of a settlement sums to ``total``.
    ``settlement_id`` is the lowest posting id of the group. ``evidence`` names the rules to apply,
    in order. A burst ends at a gap longer than ``burst_seconds`` and excludes undated items.
    """
    is_credit = F.col("is_credit")
    has_no_numbers = F.size("numbers") == 0
    rules = {
        "payment_number": [
            lambda items: _find_balanced_runs(_assign_payment_number(items), "number")
        ],
        "same_burst": [
            lambda items: _find_balanced_runs(
                _assign_bursts(items, burst_seconds), "burst"
            )
        ],
        "two_parts": [lambda items: _match_two_part_splits(items, burst_seconds)],
        # Shared payment numbers were handled earlier, and an item with none cannot conflict.
        "equal_amount": [
            lambda items: _match_equal_amounts(
                items.filter(~is_credit | has_no_numbers)
            ),
            lambda items: _match_equal_amounts(
                items.filter(is_credit | has_no_numbers)
            ),
        ],
        "total_only": [_find_balanced_runs],
    }
    open_items = (
        find_unmatched_items(
            postings.withColumn(
                "numbers", F.array_distinct(extract_payment_numbers("description"))
            ),
            entries.withColumn(
                "numbers", F.array_distinct(extract_payment_numbers("commentary"))
            ),
            keep=["numbers"],
        )
        .filter(all_not_null(_CLIENT_KEY) & (F.col("amount") > 0))
        .withColumn(
            "at", F.coalesce(to_epoch_micros("datetime"), F.lit(_UNDATED_SENTINEL))
        )
    )
    settled = []
    for rule_name in evidence:
        for find_groups in rules[rule_name]:
            groups = find_groups(open_items).select(*_ITEM_KEY, "group")
            labelled = staged(
                open_items.join(groups, list(_ITEM_KEY), "left"), "settlements"
            )
            settled.append(
                labelled.filter("group IS NOT NULL").withColumn(
                    "evidence", F.lit(rule_name)
                )
            )
            open_items = labelled.filter("group IS NULL").drop("group")

    groups = build_sequences(
        reduce(DataFrame.unionByName, settled), ["group"], ["item_id"]
    ).scan(
        settlement_id=group_aggregate(F.min, F.when(is_credit, F.col("item_id"))),
        n_credits=group_count(is_credit),
        n_entries=group_count(~is_credit),
        total=group_aggregate(F.sum, F.when(is_credit, F.col("amount"))),
    )
    return groups.rows.select(
        "settlement_id",
        side_name(),
        "item_id",
        *MATCH_KEY,
        "n_credits",
        "n_entries",
        F.col("total").cast(TOTAL),
        "evidence",
    )


def _assign_payment_number(items: DataFrame) -> DataFrame:
    """Assign each item its least frequent number found on both sides; ties go to the longest."""
    item_numbers = items.withColumn("number", F.explode("numbers"))
    join_key = [*_CLIENT_KEY, "number"]
    shared_numbers = (
        item_numbers.groupBy(*join_key)
        .agg(F.count("*").alias("n_quoting"), _has_both_sides().alias("is_shared"))
        .filter("is_shared")
    )
    sort_key = F.struct("n_quoting", -F.length("number"), "number")
    return checkpoint_to_storage(
        lookup_join(item_numbers, shared_numbers, join_key, "inner", row_id="item_id")
        .groupBy(*items.columns)
        .agg(F.min_by("number", sort_key).alias("number"))
    )


def _assign_bursts(items: DataFrame, burst_seconds: int) -> DataFrame:
    gap = F.col("at") - F.col("at_before")
    return checkpoint_to_storage(
        build_sequences(
            items.filter(F.col("datetime").isNotNull()), _CLIENT_KEY, TIMELINE_ORDER
        )
        .scan(at_before=previous_non_null(F.col("at")))
        .scan(burst=running_count(gap > burst_seconds * MICROS_PER_SECOND))
        .rows
    )


def _find_balanced_runs(items: DataFrame, *within: str) -> DataFrame:
    """Return the items in non-contradictory balanced runs, labelled with their ``group``.

    Runs may overlap. In a chain of overlapping runs, the first to end sets the reference balance.
    All runs that return to that balance are selected; these are consecutive and do not overlap.
    """
    keys = [*_CLIENT_KEY, *within]
    position = F.col("place")
    signed_amount = F.when(F.col("is_credit"), F.col("amount")).otherwise(
        -F.col("amount")
    )
    with_balance = build_sequences(
        _drop_oversized_items(items, keys), keys, TIMELINE_ORDER
    ).scan(place=running_count(), balance=running_sum(signed_amount))
    with_balance = checkpoint_to_storage(
        with_balance.rows.select(
            *keys, *_ITEM_KEY, "numbers", "amount", position, "balance"
        )
    )

    # A run starts at the most recent item whose opening balance equals the run's closing balance.
    balance_pair = F.stack(
        F.lit(2), F.lit(False), F.col("balance") - signed_amount, F.lit(True), "balance"
    )
    balance_events = with_balance.withColumn(
        "balance", F.col("balance").cast(TOTAL)
    ).select("*", balance_pair.alias("arrives", "level"))
    with_run_start = build_sequences(balance_events, [*keys, "level"], ["place"]).scan(
        began=previous_non_null(F.when(~F.col("arrives"), position))
    )

    run_start = F.col("began")
    run = F.coalesce("run", "next_run")
    is_chain_start = run_start > F.coalesce("last_end", F.lit(0))
    is_selected = run_start.isNotNull() & (F.col("balance") == F.col("chain.balance"))
    selected_run = F.when(
        is_selected, F.struct(run_start, F.struct(*_ITEM_KEY).alias("group"))
    )
    members = (
        build_sequences(
            checkpoint_to_storage(with_run_start.rows.filter("arrives")),
            keys,
            ["place"],
        )
        .scan(last_end=previous_non_null(F.when(run_start.isNotNull(), position)))
        .scan(chain=running_max(F.when(is_chain_start, F.struct(position, "balance"))))
        .scan(next_run=next_non_null(selected_run))
        .rows.withColumn("run", selected_run)
        .filter(run["began"] <= position)
        .select(*_ITEM_KEY, "numbers", run["group"].alias("group"))
    )
    return _drop_contradictory_groups(checkpoint_to_storage(members))


def _drop_oversized_items(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop items that exceed the other side's total, as they would only break up balanced runs."""
    is_credit = F.col("is_credit")
    amount = F.col("amount")
    with_totals = build_sequences(items, keys, TIMELINE_ORDER).scan(
        credited=group_aggregate(F.sum, F.when(is_credit, amount)),
        booked=group_aggregate(F.sum, F.when(~is_credit, amount)),
    )
    other_side_total = F.when(is_credit, F.col("booked")).otherwise(F.col("credited"))
    return checkpoint_to_storage(
        with_totals.rows.filter(is_true(amount <= other_side_total))
    )


def _drop_contradictory_groups(members: DataFrame) -> DataFrame:
    contradictory = (
        members.select("group", "is_credit", F.explode("numbers").alias("number"))
        .groupBy("group", "number")
        .agg(
            _has_both_sides().alias("is_shared"), F.max("is_credit").alias("is_credit")
        )
        .filter(~F.col("is_shared"))
        .groupBy("group")
        .agg(_has_both_sides().alias("contradicts"))
        .filter("contradicts")
    )
    return lookup_join(members, contradictory, ["group"], "left_anti", row_id="item_id")


def _match_two_part_splits(items: DataFrame, max_seconds: int) -> DataFrame:
    """Match credits with exactly one split, unless they share an entry with another such credit."""
    entry_cols = [
        column
        for prefix in ("first", "second")
        for column in (F.lit(False), f"{prefix}_entry_id")
    ]
    stacked_items = F.stack(F.lit(3), F.lit(True), "posting_id", *entry_cols)
    members = (
        find_split_deposits(items, max_seconds)
        .filter("n_splits = 1")
        .select(stacked_items.alias(*_ITEM_KEY), _group_id_from_credit())
        .groupBy(*_ITEM_KEY)
        .agg(F.min("group").alias("group"), F.count("*").alias("n_claims"))
        .filter("n_claims = 1")
        .withColumn("n_members", F.count("*").over(Window.partitionBy("group")))
        .filter("n_members = 3")
    )
    return _drop_contradictory_groups(
        checkpoint_to_storage(members.join(items, list(_ITEM_KEY)))
    )


def _match_equal_amounts(items: DataFrame) -> DataFrame:
    links = pair_by_nearest_time(items, [*_CLIENT_KEY, "amount"], _UNBOUNDED_GAP)
    return explode_link_endpoints(links).select(*_ITEM_KEY, _group_id_from_credit())


def _group_id_from_credit() -> Column:
    """Use the credit's item key as the group id."""
    credit = F.struct(
        F.lit(True).alias("is_credit"), F.col("posting_id").alias("item_id")
    )
    return credit.alias("group")


def _has_both_sides() -> Column:
    return F.min("is_credit") != F.max("is_credit")
