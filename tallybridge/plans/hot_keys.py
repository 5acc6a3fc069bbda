"""Detect hot keys: skewed keys with more rows than one task should handle.

The bounded-size sample affects only partitioning. Results never depend on it: any choice of hot
keys and split points produces the same rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybridge.plans.storage import checkpoint_to_storage

MIN_SLICE_ROWS_SETTING = "spark.tallybridge.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 8_192

# Caps the sample size, and therefore every broadcast table of hot keys, regardless of input size.
MAX_SLICES = 65_536

# An input too small for this many slices is faster to process directly than to sample.
_MIN_SLICES = 16

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16

_row_bound: ContextVar[int | None] = ContextVar("row_bound", default=None)


@dataclass(frozen=True)
class HotKeys:
    """A DataFrame's hot keys, each with the sorted split points that divide it into even slices."""

    table: DataFrame
    keys: Sequence[str]
    most_cuts: int

    def with_cuts(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the split points of each row's key; null unless the key is hot."""
        return broadcast_join_slices(
            df, self.table.withColumnRenamed("_cuts", output_col), self.keys
        )

    def with_slice_count(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the number of slices of each row's key; 1 unless the key is hot."""
        counts = self.table.select(*self.keys, (F.size("_cuts") + 1).alias(output_col))
        return broadcast_join_slices(df, counts, self.keys).fillna(1, [output_col])


def target_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if needed to use all cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def python_task_count(df: DataFrame, rows_per_task: int = 2_000) -> int:
    """Return the task count for an expensive Python step, based on its row count.

    Spark sizes partitions by bytes, which would give such a step too few tasks.
    """
    return min(df.count() // rows_per_task + 1, target_parallelism(df.sparkSession))


@contextmanager
def rows_at_most(n_rows: int) -> Iterator[None]:
    """Declare an upper bound on input row counts for hot key detection within this block.

    If the bound is too small to warrant splitting, inputs are not counted.
    """
    token = _row_bound.set(n_rows)
    try:
        yield
    finally:
        _row_bound.reset(token)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> HotKeys | None:
    """Find keys large enough to fill a shuffle partition, with split points along ``sort_key``.

    Returns None if there are no such keys. ``df`` is read twice, so it should come directly from a
    table or a checkpoint.
    """
    n_rows = _row_count_or_bound(df)
    if not (n_slices := _slice_count(df.sparkSession, n_rows)):
        return None

    samples_per_slice = min(_SAMPLES_PER_SLICE, n_rows // n_slices)
    sample_size = n_slices * samples_per_slice
    sample = df.sample(sample_size / n_rows, seed=0).select(
        *keys, sort_key.alias("_cut")
    )
    window = Window.partitionBy(*keys).orderBy("_cut")
    is_slice_end = F.row_number().over(window) % samples_per_slice == 0
    has_full_next_slice = F.lead(F.lit(True), samples_per_slice, False).over(window)
    split_points = checkpoint_to_storage(
        sample.withColumn("_is_cut", is_slice_end & has_full_next_slice)
        .filter("_is_cut")
        .limit(2 * n_slices)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        .filter(F.size("_cuts") + 1 >= _SLICES_PER_PARTITION)
    )
    max_split_points = split_points.agg(F.max(F.size("_cuts"))).first()[0]
    return HotKeys(split_points, keys, max_split_points) if max_split_points else None


def find_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the join keys whose input and output rows would fill a shuffle partition, or None.

    ``_left_ways`` and ``_right_ways`` are the salt bucket counts that split each key into roughly
    square cells. Keys are counted exactly, since a key too rare to be sampled can still produce
    most of the join output. If more than ``MAX_SLICES`` keys are hot, the smaller ones are each a
    tiny share of the work and are left unsalted.
    """
    tagged_keys = left.select(*keys, F.lit(1).alias("_is_left")).union(
        right.select(*keys, F.lit(0))
    )
    n_rows = _row_count_or_bound(tagged_keys)
    if not (n_slices := _slice_count(left.sparkSession, n_rows)):
        return None

    n_left = F.col("_n_left")
    n_right = F.col("_n_right")
    rows_per_slice = n_rows / n_slices
    join_cost = n_left * n_right + n_left + n_right
    max_cells = target_parallelism(left.sparkSession) * _SLICES_PER_PARTITION**2
    n_cells = F.least(F.ceil(join_cost / rows_per_slice), F.lit(max_cells))

    def compute_bucket_count(n_this_side: Column, n_other_side: Column) -> Column:
        ideal_count = F.ceil(
            F.sqrt(n_cells * n_this_side / F.greatest(n_other_side, F.lit(1)))
        )
        return F.greatest(F.least(ideal_count, n_cells, n_this_side), F.lit(1)).cast(
            "int"
        )

    grids = checkpoint_to_storage(
        tagged_keys.groupBy(*keys)
        .agg(
            F.sum("_is_left").cast("double").alias("_n_left"),
            F.sum(1 - F.col("_is_left")).cast("double").alias("_n_right"),
        )
        .filter(join_cost >= rows_per_slice * _SLICES_PER_PARTITION)
        .orderBy(join_cost.desc())
        .limit(MAX_SLICES)
        .withColumns(
            {
                "_left_ways": compute_bucket_count(n_left, n_right),
                "_right_ways": compute_bucket_count(n_right, n_left),
            }
        )
        .drop("_n_left", "_n_right")
    )
    return None if grids.isEmpty() else grids


def broadcast_join_slices(
    df: DataFrame, slices_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, with null-safe equality, to a table with at most one row per slice of a hot key.

    Such a table has fewer than ``4 * MAX_SLICES`` rows, which makes it safe to broadcast.
    """
    key_aliases = {key: f"_hot_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = df.join(
        F.broadcast(slices_df.withColumnsRenamed(key_aliases)), condition, "left"
    )
    return joined.drop(*key_aliases.values())


def _row_count_or_bound(df: DataFrame) -> int:
    """Return the row count, or the declared upper bound if that is too small to split."""
    bound = _row_bound.get()
    return (
        df.count() if bound is None or _slice_count(df.sparkSession, bound) else bound
    )


def _slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of slices for ``n_rows`` rows, or 0 if splitting is not worthwhile."""
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    if n_rows < min_slice_rows * _MIN_SLICES:
        return 0
    return min(
        n_rows // min_slice_rows,
        target_parallelism(spark) * _SLICES_PER_PARTITION,
        MAX_SLICES,
    )
