"""Group unmatched credits and entries whose match keys differ only in the timestamp.

Such a credit and entry are *linked* if they are within a time tolerance. The number of links can
reach credits times entries, so they are never materialized. Everything needed is derived from each
item's nearest neighbours in time order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import MICROS_PER_SECOND, to_epoch_micros
from tallybridge.operators.matching import MATCH_KEY, PAYMENT_KEY
from tallybridge.plans.sequences import (
    Sequences,
    next_non_null,
    group_aggregate,
    group_count,
    previous_non_null,
    running_count,
    build_sequences,
)
from tallybridge.plans.storage import checkpoint_to_storage

TIMELINE_ORDER = ("at", "is_credit", "item_id")


def prepare_timed_items(items: DataFrame) -> DataFrame:
    """Return items with a complete match key, with their time in epoch microseconds as ``at``."""
    return items.filter(all_not_null(MATCH_KEY)).select(
        *PAYMENT_KEY, to_epoch_micros("datetime").alias("at"), "is_credit", "item_id"
    )


def build_timelines(items: DataFrame, keys: Sequence[str]) -> Sequences:
    """Sort and number the items per key, adding the previous and next credit and entry times."""
    credit_at = F.when(F.col("is_credit"), F.col("at"))
    entry_at = F.when(~F.col("is_credit"), F.col("at"))
    return build_sequences(items, keys, TIMELINE_ORDER).scan(
        row_no=running_count(),
        credit_before=previous_non_null(credit_at),
        entry_before=previous_non_null(entry_at),
        credit_after=next_non_null(credit_at),
        entry_after=next_non_null(entry_at),
    )


def side_name() -> Column:
    """Return the ``side`` column: 'bank' for a credit and 'register' for an entry."""
    return F.when(F.col("is_credit"), "bank").otherwise("register").alias("side")


def group_into_cases(items: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Group linked unmatched items into cases, the connected components of the link graph.

    An item that falls between two linked items is linked to one of them. A case is therefore a
    contiguous range of its timeline, and a new case starts at every gap that no link spans.
    """
    tolerance_micros = max_seconds * MICROS_PER_SECOND
    is_credit = F.col("is_credit")
    event_time = F.col("at")
    shortest_span = F.least(
        F.when(is_credit, event_time).otherwise(F.col("credit_after"))
        - F.col("entry_before"),
        F.when(~is_credit, event_time).otherwise(F.col("entry_after"))
        - F.col("credit_before"),
    )
    is_new_case = shortest_span.isNull() | (shortest_span > tolerance_micros)
    timelines = build_timelines(prepare_timed_items(items), PAYMENT_KEY).scan(
        case_no=running_count(is_new_case)
    )
    case_keys = (*PAYMENT_KEY, "case_no")
    case_items = checkpoint_to_storage(
        timelines.rows.select(*case_keys, "is_credit", "item_id")
    )
    return (
        build_sequences(case_items, case_keys, ["item_id"])
        .scan(
            case_id=group_aggregate(F.min, F.when(is_credit, F.col("item_id"))),
            n_credits=group_count(is_credit),
            n_entries=group_count(~is_credit),
        )
        .rows.filter((F.col("n_credits") > 0) & (F.col("n_entries") > 0))
        .select(side_name(), "item_id", "case_id", "n_credits", "n_entries")
    )
