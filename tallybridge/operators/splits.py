"""Find credits that the register booked as two smaller entries.

This is a variant of 3SUM, for which all known algorithms take roughly O(n^2) time, so the aim is
to keep n small and the work cheap and well distributed:

1. Duplicates are collapsed into a single *point* with a count.
2. Points are compared only within the same account and time bucket.
3. In a typical small bucket, an equi-join looks up each entry's complement (credit minus entry).
4. A large bucket is partitioned into *tiles* by the remainders of its amounts. Entries with
   remainders i and j can only sum to a credit with remainder i + j, so each split falls in one
   tile. Within a tile, each credit's complements are looked up in one vectorised step, without
   materialising pairs as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.times import MICROS_PER_SECOND, block_start
from tallybridge.operators.cases import prepare_timed_items
from tallybridge.operators.matching import PAYMENT_KEY
from tallybridge.operators.sweeps import ACCOUNT_KEY
from tallybridge.plans.hot_keys import python_task_count
from tallybridge.plans.joins import lookup_join
from tallybridge.plans.sequences import (
    next_non_null,
    group_aggregate,
    group_count,
    build_sequences,
)
from tallybridge.plans.shipping import register_pickle_by_value
from tallybridge.plans.storage import checkpoint_to_storage
from tallybridge.schemas import MONEY

register_pickle_by_value(__name__)

_TIME_BUCKET_KEY = (*ACCOUNT_KEY, "stretch")
_POINT_COLUMNS = ("at", "is_credit", "n_copies", "point_id", "next_id")
_MAX_JOIN_POINTS = 32
_TILE_POINTS = 8_192
_NO_ID = np.iinfo(np.int64).max
_SPLIT_RESULT_TYPE = pa.struct(
    {"point_id": pa.int64(), "n_pairs": pa.int64(), "pair": pa.list_(pa.int64())}
)


def find_split_deposits(
    items: DataFrame, max_seconds: int = 900, tile_points: int = _TILE_POINTS
) -> DataFrame:
    """Find credits that equal the sum of two entries within ``max_seconds`` of them.

    ``items`` is the output of ``matching.find_unmatched_items``. Each result row includes the
    number of matching entry pairs and the pair with the lowest ids.
    """
    positive_items = prepare_timed_items(items).filter(F.col("amount") > 0)
    item_id = F.col("item_id")
    duplicate_groups = build_sequences(
        positive_items, [*PAYMENT_KEY, "at", "is_credit"], [item_id]
    ).scan(
        point_id=group_aggregate(F.min, item_id),
        n_copies=group_count(),
        next_id=next_non_null(item_id),
    )
    labelled = checkpoint_to_storage(duplicate_groups.rows)
    points = labelled.filter(item_id == F.col("point_id"))
    tolerance_micros = max_seconds * MICROS_PER_SECOND
    bucketed = checkpoint_to_storage(_assign_time_buckets(points, tolerance_micros))
    is_large_bucket = F.col("n_points") > min(tile_points, _MAX_JOIN_POINTS)
    matches = _find_splits_by_join(bucketed.filter(~is_large_bucket), tolerance_micros)
    if not bucketed.filter(is_large_bucket).isEmpty():
        matches = matches.unionByName(
            _search_tiles(
                bucketed.filter(is_large_bucket), tolerance_micros, tile_points
            )
        )

    splits = matches.groupBy("point_id").agg(
        F.min("pair").alias("pair"), F.sum("n_pairs").alias("n_splits")
    )
    credits = labelled.filter("is_credit")
    return lookup_join(credits, splits, ["point_id"], "inner", row_id="item_id").select(
        item_id.alias("posting_id"),
        F.col("pair")[0].alias("first_entry_id"),
        F.col("pair")[1].alias("second_entry_id"),
        "n_splits",
    )


def _assign_time_buckets(points: DataFrame, tolerance_micros: int) -> DataFrame:
    """Assign each credit to one time bucket and replicate entries to all buckets within tolerance.

    Only buckets with a credit and at least two entries are kept, as no others can contain a split.
    """
    is_credit = F.col("is_credit")
    at = F.col("at")
    width = max(tolerance_micros, 1)
    padding = F.when(is_credit, 0).otherwise(tolerance_micros)
    bucket_starts = F.sequence(
        block_start(at - padding, width), at + padding, F.lit(width)
    )
    bucketed = points.withColumn("stretch", F.explode(bucket_starts))
    with_counts = build_sequences(bucketed, _TIME_BUCKET_KEY, ["point_id"]).scan(
        n_points=group_count(),
        has_credit=group_aggregate(F.max, is_credit),
        n_entries=group_aggregate(F.sum, F.when(~is_credit, F.col("n_copies"))),
    )
    return with_counts.rows.filter(F.col("has_credit") & (F.col("n_entries") >= 2))


def _find_splits_by_join(bucketed: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return one row per credit point and pair of entry points that sums to it.

    Each row has the credit's ``point_id``, the number of entry pairs and the lowest-id pair.
    """
    credit, small, large = map(F.col, ("credit", "small", "large"))

    def select_side(name: str, is_credit: bool) -> DataFrame:
        point = F.struct("amount", "point_id", "at", "n_copies", "next_id").alias(name)
        return bucketed.filter(F.col("is_credit") == is_credit).select(
            *_TIME_BUCKET_KEY, point
        )

    def is_in_window(entry: Column) -> Column:
        return F.abs(entry["at"] - credit["at"]) <= tolerance_micros

    is_same_point = small["point_id"] == large["point_id"]
    n = small["n_copies"]
    n_pairs = F.when(is_same_point, F.shiftright(n * (n - 1), 1)).otherwise(
        n * large["n_copies"]
    )
    other_id = F.when(is_same_point, small["next_id"]).otherwise(large["point_id"])
    return (
        select_side("credit", True)
        .join(select_side("small", False), list(_TIME_BUCKET_KEY))
        .filter(is_in_window(small) & (2 * small["amount"] <= credit["amount"]))
        .withColumn("rest", (credit["amount"] - small["amount"]).cast(MONEY))
        .join(
            select_side("large", False).withColumn("rest", large["amount"]),
            [*_TIME_BUCKET_KEY, "rest"],
        )
        .filter(is_in_window(large) & (small <= large) & (n_pairs > 0))
        .select(
            "credit.point_id",
            n_pairs.alias("n_pairs"),
            F.sort_array(F.array(small["point_id"], other_id)).alias("pair"),
        )
    )


def _search_tiles(
    bucketed: DataFrame, tolerance_micros: int, tile_points: int
) -> DataFrame:
    """Find splits as ``_find_splits_by_join`` does, but return one row per credit and tile."""

    @F.arrow_udf("array<struct<point_id: long, n_pairs: long, pair: array<long>>>")
    def search(tiles: pa.Array) -> pa.Array:
        matches = [
            list(_find_splits_in_tile(tile.values, tolerance_micros)) for tile in tiles
        ]
        return pa.array(matches, pa.list_(_SPLIT_RESULT_TYPE))

    # The moduli 7, 37, 67, ... are coprime to 30, so round amounts spread evenly over remainders.
    n_points, modulus, remainder, other_remainder = map(
        F.col, ("n_points", "modulus", "remainder", "other")
    )
    large_bucket_modulus = 7 + 30 * F.floor(n_points / (30 * tile_points))
    paired_remainder = F.when(
        F.col("is_credit"), F.pmod(remainder - other_remainder, modulus)
    ).otherwise(remainder)
    return (
        bucketed.withColumn("next_id", F.coalesce("next_id", F.lit(_NO_ID)))
        .withColumn("units", (F.col("amount") * 10**MONEY.scale).cast("decimal(20,0)"))
        .withColumn(
            "modulus", F.when(n_points > tile_points, large_bucket_modulus).otherwise(1)
        )
        .withColumn("remainder", (F.col("units") % modulus).cast("long"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), modulus - 1)))
        .filter(~F.col("is_credit") | (other_remainder <= paired_remainder))
        .withColumn("tile", F.sort_array(F.array(other_remainder, paired_remainder)))
        .repartition(python_task_count(bucketed), *_TIME_BUCKET_KEY, "tile")
        .groupBy(*_TIME_BUCKET_KEY, "tile")
        .agg(
            F.sort_array(F.collect_list(F.struct("units", *_POINT_COLUMNS))).alias(
                "points"
            )
        )
        .select(F.inline_outer(search("points")))
    )


def _find_splits_in_tile(
    points: pa.StructArray, tolerance_micros: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (point id, pair count, lowest-id pair) for each credit with splits in a sorted tile."""
    decimal_units, *other_columns = points.flatten()
    at, is_credit, n_copies, point_ids, next_ids = (
        column.to_numpy(zero_copy_only=False) for column in other_columns
    )
    if is_credit.all():
        return
    if decimal_units[-1].as_py() < 2**63:
        units = decimal_units.cast(pa.int64()).to_numpy()
    else:
        units = np.array([int(value) for value in decimal_units.to_pylist()], object)
    entry_units, entry_times, entry_counts, entry_ids, next_ids = (
        column[~is_credit] for column in (units, at, n_copies, point_ids, next_ids)
    )
    amounts, offsets, amount_idx = np.unique(
        entry_units, return_index=True, return_inverse=True
    )
    for credit_idx in np.flatnonzero(is_credit):
        is_in_window = np.abs(entry_times - at[credit_idx]) <= tolerance_micros
        counts = np.add.reduceat(entry_counts * is_in_window, offsets)
        complements = units[credit_idx] - amounts
        complement_idx = amounts.searchsorted(complements).clip(max=len(amounts) - 1)
        # An entry of exactly half the credit is its own complement, so exclude the self-pair.
        n_matches = (counts[complement_idx] - (complements == amounts)) * (
            amounts[complement_idx] == complements
        )
        if n_pairs := int(counts @ n_matches) // 2:
            candidates = np.flatnonzero(is_in_window & (n_matches[amount_idx] > 0))
            first_idx = candidates[entry_ids[candidates].argmin()]
            matches = candidates[
                amount_idx[candidates] == complement_idx[amount_idx[first_idx]]
            ]
            second_id = np.where(
                matches == first_idx, next_ids[matches], entry_ids[matches]
            ).min()
            yield int(point_ids[credit_idx]), n_pairs, [
                int(entry_ids[first_idx]),
                int(second_id),
            ]
