"""Corpus-wide ordering that spreads rows evenly across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.llm.arrays import let
from tallybridge.plans.hot_keys import target_parallelism

# Caps the sample size and the number of range boundaries, regardless of corpus size.
MAX_RANGES = 65_536

_SAMPLES_PER_RANGE = 32
_BUCKETS_PER_PARTITION = 4


def to_sortable_bytes(value: Column) -> Column:
    """Encode an integer as a nine-byte, order-preserving key with nulls last."""
    unsigned = value.cast("long").bitwiseXOR(F.lit(-(2**63)))
    return F.coalesce(F.unhex(F.lpad(F.hex(unsigned), 18, "0")), F.lit(b"\xff" * 9))


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted, fixed-width binary boundary keys. Range i covers ``[keys[i - 1], keys[i])``."""

    keys: Sequence[bytes]

    def at(self, index: Column) -> Column:
        """Return the boundary at ``index``, or null if the index is out of bounds."""
        width = len(self.keys[0]) if self.keys else 0
        boundary = F.substring(F.lit(b"".join(self.keys)), index * width + 1, width)
        return F.when(index.between(0, len(self.keys) - 1), boundary)

    def range_of(self, key: Column) -> Column:
        """Return the index of the range containing ``key``, using binary search."""
        steps = F.array(
            *[F.lit(2**bit) for bit in range(len(self.keys).bit_length(), -1, -1)]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return index + F.when(
                    self.at(index + step - 1) <= target, step
                ).otherwise(0)

            return F.aggregate(steps, F.lit(0), advance)

        return let(key, binary_search)

    def partition(self, df: DataFrame, range_col: str) -> DataFrame:
        """Repartition to one partition per range, which later windows over the ranges reuse."""
        return df.repartitionById(len(self.keys) + 1, range_col)


def sample_range_boundaries(df: DataFrame, key: Column) -> RangeBoundaries:
    """Sample keys that split ``df`` into evenly sized ranges. ``key`` must be fixed-width."""
    n_ranges = min(target_parallelism(df.sparkSession), MAX_RANGES)
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(df.count(), 1))
    sample = sorted(
        bytes(row[0]) for row in df.sample(fraction, seed=0).select(key).collect()
    )
    bounds = (
        {sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)}
        if sample
        else set()
    )
    return RangeBoundaries(sorted(bounds))


def with_shuffled_offset(
    df: DataFrame,
    group_col: str,
    weight: Column,
    id_cols: Sequence[str],
    out_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add the exclusive running total of ``weight`` within each group, in seeded random order.

    The order depends only on ``seed`` and ``id_cols``. To scale to any group size, rows are
    bucketed by the leading bits of their hash, and only the bucket subtotals go to a single task.
    ``group_col`` must not be null. ``df`` is scanned twice, so read it directly from a table.
    """
    bits = (
        target_parallelism(df.sparkSession) * _BUCKETS_PER_PARTITION - 1
    ).bit_length()
    row_hash = F.xxhash64(F.lit(seed), *id_cols)
    df = df.withColumns(
        {"_bucket": F.shiftright(row_hash, 64 - bits), "_weight": weight}
    )

    def exclusive_sum(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_weight").over(running_window) - F.col("_weight")

    bucket_offsets = (
        df.groupBy(group_col, "_bucket")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            group_col,
            "_bucket",
            exclusive_sum(Window.partitionBy(group_col).orderBy("_bucket")).alias(
                out_col
            ),
        )
    )
    bucket_window = Window.partitionBy(group_col, "_bucket").orderBy(row_hash, *id_cols)
    return (
        df.join(bucket_offsets, [group_col, "_bucket"])
        .withColumn(out_col, F.col(out_col) + exclusive_sum(bucket_window))
        .drop("_bucket", "_weight")
    )
