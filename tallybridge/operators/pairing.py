"""Greedy one-to-one matching of unmatched items by nearest timestamp.

Candidate links are processed in (time gap, posting id, entry id) order, and a link is accepted if
both endpoints are still unmatched. Mutual nearest neighbours are paired using only window
functions, which resolves nearly all items. Only items with conflicting candidates go to Python.

A timeline of such items can be too large for one task, so it is split into blocks. Each block
accepts the links that no outside item can affect; unresolved items are split again in the next pass.

Items with the same side (credit or entry) and timestamp form a *stack*, lowest id on top. Blocks
hold only the top ``max_depth`` items of a stack; deeper items are paired by depth or deferred to a
later pass.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.nulls import is_true
from tallybridge.functions.times import MICROS_PER_SECOND, micros_to_seconds
from tallybridge.operators.cases import (
    TIMELINE_ORDER,
    build_timelines,
    prepare_timed_items,
)
from tallybridge.operators.matching import PAYMENT_KEY
from tallybridge.plans.sequences import (
    next_non_null,
    group_count,
    previous_non_null,
    running_count,
    running_max,
    build_sequences,
)
from tallybridge.plans.shipping import register_pickle_by_value
from tallybridge.plans.storage import checkpoint_to_storage, staged

register_pickle_by_value(__name__)

_LINK_SCHEMA = pa.schema(
    {"posting_id": pa.int64(), "entry_id": pa.int64(), "lag": pa.int64()}
)

# Block capacity in full stacks. Every second pass shifts the boundaries by half a block, so the best
# unresolved link and its competing links (at most four stacks) eventually fall within one block.
_STACKS_PER_BLOCK = 8

_OPPOSITE_DIRECTION = {"before": "after", "after": "before"}


def match_closest_first(items: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Pair items from ``matching.find_unmatched_items``, with each entry's lag behind its credit."""
    links = pair_by_nearest_time(
        prepare_timed_items(items), PAYMENT_KEY, max_seconds * MICROS_PER_SECOND
    )
    return links.select(
        "posting_id", "entry_id", micros_to_seconds(F.col("lag")).alias("lag_seconds")
    )


def pair_by_nearest_time(
    items: DataFrame, keys: Sequence[str], max_gap: int, max_depth: int = 16_384
) -> DataFrame:
    """Pair timestamped items that have equal ``keys`` and are at most ``max_gap`` microseconds apart."""
    with_partners = checkpoint_to_storage(_with_mutual_partners(items, keys, max_gap))
    mutual_pairs = with_partners.filter("is_credit AND partner IS NOT NULL")
    lag = F.col("partner.at") - F.col("at")
    accepted = [
        mutual_pairs.select("item_id", "partner.item_id", lag).toDF(*_LINK_SCHEMA.names)
    ]
    items = with_partners.filter("partner IS NULL")
    while True:
        candidates = checkpoint_to_storage(
            _candidate_items(items, keys, max_gap, max_depth)
        )
        if candidates.isEmpty():
            return reduce(DataFrame.union, accepted)
        links = _pair_in_blocks(
            candidates, keys, max_gap, max_depth, shifted=len(accepted) % 2 == 0
        )
        may_span_blocks = F.col("place") > max_depth * _STACKS_PER_BLOCK // 2
        if candidates.filter(may_span_blocks | (F.col("depth") >= max_depth)).isEmpty():
            return reduce(DataFrame.union, accepted, links)
        links = checkpoint_to_storage(
            links.union(_pair_deep_items(candidates, keys, max_depth))
        )
        accepted.append(links)
        unmatched = candidates.join(
            explode_link_endpoints(links), ["is_credit", "item_id"], "left_anti"
        )
        items = staged(unmatched.select(*keys, *TIMELINE_ORDER), "open-items")


def explode_link_endpoints(links: DataFrame) -> DataFrame:
    """Explode each link into two rows, one with each endpoint's ``is_credit`` and ``item_id``."""
    endpoints = F.stack(F.lit(2), F.lit(True), "posting_id", F.lit(False), "entry_id")
    return links.select("*", endpoints.alias("is_credit", "item_id"))


def _neighbour_time(direction: str, *, same_side: bool) -> Column:
    """Return the timestamp of the nearest same- or opposite-side item 'before' or 'after' this one."""
    is_credit = F.col("is_credit") == same_side
    return F.when(is_credit, F.col(f"credit_{direction}")).otherwise(
        F.col(f"entry_{direction}")
    )


def _neighbour_distance(direction: str, *, same_side: bool) -> Column:
    return F.abs(_neighbour_time(direction, same_side=same_side) - F.col("at"))


def _has_candidate(max_gap: int) -> Column:
    return (
        F.least(
            *[
                _neighbour_distance(direction, same_side=False)
                for direction in _OPPOSITE_DIRECTION
            ]
        )
        <= max_gap
    )


def _is_stack_top() -> Column:
    return ~_neighbour_distance("before", same_side=True).eqNullSafe(0)


def _with_mutual_partners(
    items: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Return items that have a candidate link, with ``partner`` set for mutual nearest neighbours.

    A mutual link is accepted before any competing link, and removing its endpoints does not affect
    any other match.
    """

    def is_nearest(direction: str) -> Column:
        gap, opposite_gap = (
            _neighbour_distance(d, same_side=False)
            for d in (direction, _OPPOSITE_DIRECTION[direction])
        )
        return _is_stack_top() & (gap <= max_gap) & ~is_true(opposite_gap <= gap)

    def build_proposal(direction: str) -> Column:
        return F.struct(*TIMELINE_ORDER, is_nearest(direction).alias("is_willing"))

    def get_mutual_partner(direction: str) -> Column:
        proposal = F.col(f"offer_{direction}")
        is_other_side = proposal["is_credit"] != F.col("is_credit")
        return F.when(
            is_nearest(direction) & proposal["is_willing"] & is_other_side, proposal
        )

    return (
        build_timelines(items.select(*keys, *TIMELINE_ORDER), keys)
        .scan(
            offer_before=previous_non_null(build_proposal("after")),
            offer_after=next_non_null(build_proposal("before")),
        )
        .rows.filter(_has_candidate(max_gap))
        .select(
            *keys,
            *TIMELINE_ORDER,
            F.coalesce(*map(get_mutual_partner, _OPPOSITE_DIRECTION)).alias("partner"),
        )
    )


def _candidate_items(
    items: DataFrame, keys: Sequence[str], max_gap: int, max_depth: int
) -> DataFrame:
    """Return matchable items with their stack ``depth`` and the ``place`` used to assign blocks.

    An item is dropped if it has no candidate link, or if the items above it in its stack would
    exhaust the opposite side.
    """
    is_credit = F.col("is_credit")
    has_candidate = _has_candidate(max_gap)
    depth = F.col("row_no") - F.col("top_row_no") + 1
    n_other_side = F.when(is_credit, F.col("n_entries")).otherwise(F.col("n_credits"))
    is_matchable = has_candidate & (depth <= n_other_side)
    return (
        build_timelines(items.select(*keys, *TIMELINE_ORDER), keys)
        .scan(
            top_row_no=running_max(F.when(_is_stack_top(), F.col("row_no"))),
            n_credits=group_count(has_candidate & is_credit),
            n_entries=group_count(has_candidate & ~is_credit),
        )
        .scan(place=running_count(is_matchable & (depth <= max_depth)))
        .rows.filter(is_matchable)
        .withColumn("depth", depth)
        .drop("row_no", "top_row_no", "n_credits", "n_entries")
    )


def _pair_deep_items(
    candidates: DataFrame, keys: Sequence[str], max_depth: int
) -> DataFrame:
    """Pair the items deeper than ``max_depth``, which are excluded from blocks.

    Items for which a stack is the unique nearest neighbour are ranked by distance and id, and the
    k-th is paired with the stack's item at depth k. The ranking holds only up to the first ambiguous
    distance: that of an item that could match elsewhere, or could come from beyond the next stack
    on the same side.
    """

    def build_marker(
        is_credit: Column, timestamp: Column, distance: Column, is_unambiguous: Column
    ) -> Column:
        fields = {
            "is_credit": is_credit,
            "at": timestamp,
            "distance": distance,
            "is_sure": is_unambiguous,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    markers = []
    for direction, opposite in _OPPOSITE_DIRECTION.items():
        other_side_gap = _neighbour_distance(direction, same_side=False)
        same_side_gap = _neighbour_distance(direction, same_side=True)
        is_unique_nearest = ~is_true(
            _neighbour_distance(opposite, same_side=False) <= other_side_gap
        )
        ambiguous_distance = F.when(
            (same_side_gap > 0) & other_side_gap.isNotNull(),
            F.greatest(same_side_gap, other_side_gap),
        )
        target_time = _neighbour_time(direction, same_side=False)
        markers.append(
            build_marker(
                ~F.col("is_credit"), target_time, other_side_gap, is_unique_nearest
            )
        )
        markers.append(
            build_marker(
                F.col("is_credit"), F.col("at"), ambiguous_distance, F.lit(False)
            )
        )

    stack_key = [*keys, "is_credit", "at"]
    proposals = candidates.select(
        *keys, F.struct("item_id", "at").alias("suitor"), F.inline(F.array(*markers))
    ).filter(F.col("distance").isNotNull())
    ranked_proposals = (
        build_sequences(proposals, stack_key, ["distance", "is_sure", "suitor.item_id"])
        .scan(depth=running_count(), n_doubts=running_count(~F.col("is_sure")))
        .rows.filter((F.col("n_doubts") == 0) & (F.col("depth") > max_depth))
    )
    item = F.struct("item_id", "at")
    partner = F.col("suitor")
    credit = F.when(F.col("is_credit"), item).otherwise(partner)
    entry = F.when(F.col("is_credit"), partner).otherwise(item)
    return (
        candidates.join(ranked_proposals, ["depth", *stack_key])
        .select(credit["item_id"], entry["item_id"], entry["at"] - credit["at"])
        .toDF(*_LINK_SCHEMA.names)
        .distinct()
    )


def _pair_in_blocks(
    candidates: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    max_depth: int,
    shifted: bool,
) -> DataFrame:
    block_size = max_depth * _STACKS_PER_BLOCK
    block_id = F.floor(
        (F.col("place") - 1 + (block_size // 2 if shifted else 0)) / block_size
    )
    blocks = (
        candidates.filter(F.col("depth") <= max_depth)
        .groupBy(*keys, block_id)
        .agg(
            F.sort_array(F.collect_list(F.struct(*TIMELINE_ORDER))).alias("items"),
            F.min_by(F.array("entry_before", "credit_before"), "place").alias("before"),
            F.max_by(F.array("entry_after", "credit_after"), "place").alias("after"),
        )
        .select("items", "before", "after")
    )

    def pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                link
                for items, before, after in zip(*batch.columns)
                for link in _resolve_block_links(
                    _build_stacks(items.values, max_depth),
                    before.as_py(),
                    after.as_py(),
                    max_gap,
                )
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(links, pa.struct(_LINK_SCHEMA))
            )

    return blocks.mapInArrow(pair_batches, "posting_id long, entry_id long, lag long")


@dataclass(eq=False)
class _Stack:
    """Unmatched items with the same side and timestamp, doubly linked to the nearest non-empty stacks."""

    at: int
    is_credit: bool
    ids: deque[int]
    is_cut_off: bool
    earlier: _Stack | None = None
    later: _Stack | None = None


def _build_stacks(items: pa.StructArray, max_depth: int) -> list[_Stack]:
    timestamps, is_credit, ids = (
        column.to_numpy(zero_copy_only=False) for column in items.flatten()
    )
    boundaries = (
        np.flatnonzero(
            (timestamps[1:] != timestamps[:-1]) | (is_credit[1:] != is_credit[:-1])
        )
        + 1
    )
    return [
        _Stack(
            int(timestamps[i]),
            bool(is_credit[i]),
            deque(ids[i:j].tolist()),
            j - i == max_depth,
        )
        for i, j in pairwise([0, *boundaries.tolist(), len(ids)])
    ]


def _resolve_block_links(
    stacks: list[_Stack], before: list, after: list, max_gap: int
) -> Iterator[tuple[int, int, int]]:
    """Yield, in priority order, the links that no item outside the block can affect.

    The best remaining link always joins adjacent stacks, so only those links are queued. ``before``
    and ``after``, indexed by ``is_credit``, hold the timestamps of the nearest unresolved items on
    each side. If one of those could compete with a link, both of its stacks become unresolved too.
    """
    before = [-math.inf if timestamp is None else timestamp for timestamp in before]
    after = [math.inf if timestamp is None else timestamp for timestamp in after]
    last = stacks[-1]
    if after[last.is_credit] == last.at:
        # The rest of this stack cannot compete: processing stops once its in-block items run out.
        last.is_cut_off, after[last.is_credit] = True, math.inf

    heap, tiebreaker = [], count()

    def connect(left: _Stack | None, right: _Stack | None) -> None:
        if left:
            left.later = right
        if right:
            right.earlier = left
        if (link := _best_link(left, right)) and right.at - left.at <= max_gap:
            heapq.heappush(
                heap, (right.at - left.at, link, next(tiebreaker), left, right)
            )

    for left, right in pairwise(stacks):
        connect(left, right)
    while heap:
        gap, link, _, left, right = heapq.heappop(heap)
        if not (left.ids and right.ids):
            continue
        if link != _best_link(left, right):
            connect(left, right)
        elif (
            left.at - before[right.is_credit] <= gap
            or left.at <= before[left.is_credit]
        ):
            for stack in (left, right):
                before[stack.is_credit] = max(before[stack.is_credit], stack.at)
                stack.ids.clear()
        elif after[left.is_credit] - right.at <= gap:
            for stack in (left, right):
                after[stack.is_credit] = min(after[stack.is_credit], stack.at)
                stack.ids.clear()
        else:
            yield link
            for stack in (left, right):
                stack.ids.popleft()
                if stack.is_cut_off and not stack.ids:
                    return
            connect(
                left if left.ids else left.earlier, right if right.ids else right.later
            )


def _best_link(
    left: _Stack | None, right: _Stack | None
) -> tuple[int, int, int] | None:
    """Return the (posting id, entry id, lag) of the best link between two stacks, or ``None``."""
    if left and right and left.ids and right.ids and left.is_credit != right.is_credit:
        credits, entries = (left, right) if left.is_credit else (right, left)
        return credits.ids[0], entries.ids[0], entries.at - credits.at
    return None
