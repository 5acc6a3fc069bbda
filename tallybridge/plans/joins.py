"""Salted equi-joins for skewed keys, and size-checked broadcasts.

Adaptive query execution splits a skewed partition only when both sides of a join come directly
from a shuffle, and never on the nullable side of an outer join. Most joins here have an aggregate
on one side or are outer joins, so their hot keys are salted explicitly. Salts are hashes of row
ids, which keeps partitioning deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.nulls import all_not_null
from tallybridge.plans.hot_keys import (
    broadcast_join_slices,
    find_salt_grids,
    find_hot_keys,
    target_parallelism,
)
from tallybridge.plans.sieve import sifted

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes narrow rows."""
    return F.broadcast(df) if _has_at_most_rows(df, max_rows) else df


def single_partition_if_small(summary: DataFrame) -> DataFrame:
    """Coalesce a small, materialized summary to one partition to group and sort without a shuffle."""
    return (
        summary.coalesce(1)
        if _has_at_most_rows(summary, MAX_BROADCAST_ROWS)
        else summary
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key may occur in ``keys_df`` (null-safe), without shuffling ``df``.

    Matching rows are never dropped. False positives are very rare if ``keys_df`` is small and more
    common if it has millions of rows. Beyond the Bloom filter's capacity, all rows are kept.
    """
    if not _has_at_most_rows(keys_df, MAX_BROADCAST_ROWS):
        return sifted(df, keys_df, keys, "_passes").filter("_passes").drop("_passes")
    key_hashes = F.broadcast(keys_df.select(F.xxhash64(*keys).alias("_wanted")))
    return df.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_id: str,
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, as an inner, left, semi or anti join.

    Hot keys are salted. They are detected from ``distributed_like`` if given: a DataFrame with
    roughly the same key distribution as ``df`` that is cheaper to read.
    """
    hot_keys = find_hot_keys(
        df if distributed_like is None else distributed_like, keys, F.lit(0)
    )
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    df = _assign_salt(hot_keys.with_slice_count(df, "_salt"), row_id, "_salt")
    lookup_df = _explode_salts(hot_keys.with_slice_count(lookup_df, "_salt"), "_salt")
    return df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    left_id: str,
    right_id: str,
    left_distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join on keys that may be skewed in either input or in the output.

    Hot keys are salted on both sides, forming a grid whose cells are distributed across all tasks.
    """
    right = right.filter(all_not_null(keys))
    left_for_stats = left if left_distributed_like is None else left_distributed_like
    grids = find_salt_grids(left_for_stats, right, keys)
    if grids is None:
        return left.join(right, list(keys), how)

    salt_cols = ["_left_ways", "_right_ways"]
    left, right = (
        broadcast_join_slices(side, grids, keys).fillna(1, salt_cols)
        for side in (left, right)
    )
    left = _explode_salts(_assign_salt(left, left_id, "_left_ways"), "_right_ways")
    right = _explode_salts(_assign_salt(right, right_id, "_right_ways"), "_left_ways")
    # Pin the partition count, because Spark would otherwise coalesce partitions by input size.
    join_keys = [*keys, *salt_cols]
    n_partitions = target_parallelism(left.sparkSession)
    joined = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys), join_keys, how
    )
    # A key salted on the right always has matches, so drop unmatched rows from its empty cells.
    return joined.filter(
        (F.col("_right_ways") == 0) | F.col(right_id).isNotNull()
    ).drop(*salt_cols)


def _has_at_most_rows(df: DataFrame, n_rows: int) -> bool:
    return df.select().offset(n_rows).isEmpty()


def _assign_salt(df: DataFrame, row_id: str, salt_col: str) -> DataFrame:
    """Replace the bucket count in ``salt_col`` with a 1-based salt; unsalted keys get 0."""
    n_buckets = F.col(salt_col)
    return df.withColumn(
        salt_col,
        F.when(n_buckets > 1, F.pmod(F.hash(row_id), n_buckets) + 1).otherwise(0),
    )


def _explode_salts(df: DataFrame, salt_col: str) -> DataFrame:
    """Explode the bucket count in ``salt_col`` into one row per salt; unsalted keys get 0."""
    n_buckets = F.col(salt_col)
    salts = F.when(n_buckets > 1, F.sequence(F.lit(1), n_buckets)).otherwise(
        F.array(F.lit(0))
    )
    return df.withColumn(salt_col, F.explode(salts))
