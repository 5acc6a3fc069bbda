"""Skew-resistant window functions over groups of any size.

A plain window sorts each group in one task, so the largest account becomes a straggler. Here a
hot group is range-partitioned into slices. The window runs per slice, and state that crosses a
slice boundary (a subtotal, or the adjacent row) comes from a summary with one row per slice. All
rows are still shuffled once, and without hot groups the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallybridge.plans.hot_keys import broadcast_join_slices, find_hot_keys
from tallybridge.plans.storage import checkpoint_to_storage

_SLICE = "_slice"
_IS_HOT = "_is_hot"
_AT_NEXT_CUT = "_at_next_cut"
_GROUP_HASH = "_group_hash"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_WindowFunction = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class Scan:
    """A window function over ``value``, decomposed so that it can be evaluated per slice.

    ``within`` is evaluated over the rows of a slice. ``summary`` reduces a slice to one value,
    given the rows' sort key. ``across`` is evaluated over a group's summaries, and ``merge``
    combines its result with that of ``within``.
    """

    value: Column
    within: _WindowFunction
    summary: Callable[[str, Column], Column]
    across: _WindowFunction
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Scan:
    """Compute the cumulative sum up to and including each row."""
    return _running_scan(
        value, F.sum, lambda local, carried: F.coalesce(local + carried, local, carried)
    )


def running_min(value: Column) -> Scan:
    """Compute the cumulative minimum up to and including each row."""
    return _running_scan(value, F.min, F.least)


def running_max(value: Column) -> Scan:
    """Compute the cumulative maximum up to and including each row."""
    return _running_scan(value, F.max, F.greatest)


def running_count(condition: Column | None = None) -> Scan:
    """Count the rows up to and including each row, optionally only those matching ``condition``."""
    return running_sum(_indicator(condition))


def group_aggregate(aggregate: Callable[[str], Column], value: Column) -> Scan:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over each row's entire group."""
    full_frame_agg = _aggregate_over_frame(aggregate, _FULL_FRAME)
    return Scan(
        value,
        full_frame_agg,
        lambda name, _: aggregate(name),
        full_frame_agg,
        lambda local, overall: F.nvl(overall, local),
    )


def group_count(condition: Column | None = None) -> Scan:
    """Count the rows in each row's entire group, optionally only those matching ``condition``."""
    return group_aggregate(F.sum, _indicator(condition))


def previous_non_null(value: Column) -> Scan:
    """Get the nearest preceding non-null value. Wrap ``value`` in a struct for a plain lag."""
    lag_non_null = _aggregate_over_frame(
        lambda name: F.last(name, ignorenulls=True), _PRECEDING_FRAME
    )
    return Scan(
        value,
        lag_non_null,
        _pick_non_null_by_position(F.max_by),
        lag_non_null,
        F.coalesce,
    )


def next_non_null(value: Column) -> Scan:
    """Get the nearest following non-null value. Wrap ``value`` in a struct for a plain lead."""

    def lead_non_null(name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return Scan(
        value,
        lead_non_null,
        _pick_non_null_by_position(F.min_by),
        lead_non_null,
        F.coalesce,
    )


def _indicator(condition: Column | None) -> Column:
    return F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)


def _running_scan(value: Column, aggregate: Callable, merge: Callable) -> Scan:
    within = _aggregate_over_frame(aggregate, _RUNNING_FRAME)
    across = _aggregate_over_frame(aggregate, _PRECEDING_FRAME)
    return Scan(value, within, lambda name, _: aggregate(name), across, merge)


def _aggregate_over_frame(
    aggregate: Callable[[str], Column], frame: tuple[int, int]
) -> _WindowFunction:
    return lambda name, window: aggregate(name).over(window.rowsBetween(*frame))


def _pick_non_null_by_position(
    aggregate_by: Callable,
) -> Callable[[str, Column], Column]:
    return lambda name, sort_key: aggregate_by(
        name, F.when(F.col(name).isNotNull(), sort_key)
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by keys and ordered within each group. Create with ``build_sequences``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    has_hot_groups: bool

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding internal helper columns."""
        return self.sliced.drop(_SLICE, _IS_HOT, _AT_NEXT_CUT, _GROUP_HASH)

    def scan(self, **scans: Scan) -> Sequences:
        """Add one column per scan. Chained calls reuse the same shuffle of the rows."""
        values = {name: scan.value for name, scan in scans.items()}
        scanned = (
            self._shuffled()
            .withColumns(values)
            .withColumns(
                {name: scan.within(name, self._window) for name, scan in scans.items()}
            )
        )
        if not self.has_hot_groups:
            return replace(self, sliced=scanned)

        carry_cols = {name: f"_carried_{name}" for name in scans}
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        # Checkpoint the summaries; otherwise each additional scan would double the plan size.
        summaries = checkpoint_to_storage(
            self.sliced.filter(_IS_HOT)
            .withColumns(values)
            .groupBy(*self._groups)
            .agg(
                *[
                    scans[name].summary(name, _sort_key(self.order)).alias(name)
                    for name in scans
                ]
            )
            .withColumns(
                {
                    carry_cols[name]: scans[name].across(name, summary_window)
                    for name in scans
                }
            )
            .drop(*scans)
        )
        merged = broadcast_join_slices(scanned, summaries, self._groups).withColumns(
            {
                name: scans[name].merge(F.col(name), F.col(carry_cols[name]))
                for name in scans
            }
        )
        return replace(self, sliced=merged.drop(*carry_cols.values()))

    def reorder(self, *order: Column | str) -> Sequences:
        """Change the sort order within each group. Reshuffles only if there are hot groups."""
        if self.has_hot_groups:
            return build_sequences(checkpoint_to_storage(self.rows), self.keys, order)
        return replace(self, order=order)

    @property
    def _groups(self) -> list[str]:
        """The window partition keys. Including the hot flag lets filters on it be pushed down."""
        return [_IS_HOT, _SLICE, *self.keys] if self.has_hot_groups else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(_GROUP_HASH, *self._groups).orderBy(*self.order)

    def _shuffled(self) -> DataFrame:
        """Repartition by group, adding a hash to sort on first to avoid comparing string keys."""
        if _GROUP_HASH in self.sliced.columns:
            return self.sliced
        repartitioned = self.sliced.repartition(*self._groups)
        return repartitioned.withColumn(_GROUP_HASH, F.xxhash64(*self._groups))


def build_sequences(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> Sequences:
    """Group rows by ``keys`` (null-safe) and sort them by ``order`` (nulls first).

    ``order`` should be unique within a group, since tied rows cannot be split across slices.
    ``df`` is read several times, so it should come directly from a table or a checkpoint.
    """
    return _slice_hot_groups(df, keys, order, value=F.lit(0))


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the next row in the same group.

    This is ``next_non_null`` without the summary pass. Each split point is the first row of a
    slice, so it can carry the value needed by the last row of the previous slice.
    """
    value = F.struct(*columns)
    groups = _slice_hot_groups(df, keys, order, value)
    next_value = F.lead(value).over(groups._window)
    if groups.has_hot_groups:
        next_value = F.coalesce(next_value, _AT_NEXT_CUT)
    return replace(
        groups, sliced=groups._shuffled().withColumn("next", next_value)
    ).rows


def _sort_key(order: Sequence[Column | str]) -> Column:
    columns = [F.col(column) if isinstance(column, str) else column for column in order]
    return F.struct(*[column.alias(f"by_{i}") for i, column in enumerate(columns)])


def _slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column
) -> Sequences:
    """Assign hot groups' rows to slices by binary search, and add the next split point's ``value``.

    Never filter on the slice index: predicate pushdown would inline each search step into the next.
    """
    sort_key = _sort_key(order)
    hot_keys = find_hot_keys(
        df, keys, F.struct(sort_key.alias("position"), value.alias("value"))
    )
    if not hot_keys:
        return Sequences(df, keys, order, has_hot_groups=False)

    split_points = F.col("_cuts")
    slice_index = F.col(_SLICE)
    df = hot_keys.with_cuts(df, "_cuts").withColumns(
        {_IS_HOT: split_points.isNotNull(), _SLICE: F.lit(0), "_position": sort_key}
    )
    for bit in reversed(range(hot_keys.most_cuts.bit_length())):
        is_at_or_after_split = F.get(split_points, slice_index + (2**bit - 1))[
            "position"
        ] <= F.col("_position")
        df = df.withColumn(
            _SLICE, slice_index + F.when(is_at_or_after_split, 2**bit).otherwise(0)
        )
    df = df.withColumn(_AT_NEXT_CUT, F.get(split_points, slice_index)["value"]).drop(
        "_cuts", "_position"
    )
    return Sequences(df, keys, order, has_hot_groups=True)
