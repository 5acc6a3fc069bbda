"""Tests for the ordering and array helpers shared by the operators."""

import bisect
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallybridge.llm.arrays import prefix_sums
from tallybridge.llm.ordering import (
    to_sortable_bytes,
    sample_range_boundaries,
    with_shuffled_offset,
)
from tests.support import to_sorted_tuples


def test_prefix_sums_handle_any_array_length(spark):
    arrays = [[(7 * i) % 11 for i in range(n)] for n in (0, 1, 2, 3, 8, 9, 1_000)]
    df = spark.createDataFrame([(numbers,) for numbers in arrays], "numbers array<int>")
    totals = [row[0] for row in df.select(prefix_sums(F.col("numbers"))).collect()]
    assert totals == [list(accumulate(numbers)) for numbers in arrays]


def test_range_partitions_are_balanced_and_preserve_numeric_order(spark):
    df = spark.range(-5_000, 5_000).selectExpr("nullif(id * 999999999999, 0) AS n")
    key = to_sortable_bytes(F.col("n"))
    boundaries = sample_range_boundaries(df, key)
    actual = (
        df.orderBy(F.asc_nulls_last("n"))
        .select(key, boundaries.range_of(key))
        .collect()
    )
    assert actual == sorted(actual)
    assert all(
        range_id == bisect.bisect_right(boundaries.keys, key)
        for key, range_id in actual
    )
    sizes = Counter(range_id for _, range_id in actual)
    assert len(sizes) >= 8
    assert max(sizes.values()) < 2 * len(actual) / len(sizes)


@pytest.mark.parametrize("seed", [0, 1])
def test_shuffled_offsets_match_window_function(spark, seed):
    df = spark.range(3_000).selectExpr("id", "least(id % 9, 2) AS g", "id % 5 AS w")
    result_df = with_shuffled_offset(df, "g", F.col("w"), ["id"], "start", seed)
    expected_df = df.selectExpr(
        "id", f"sum(w) OVER (PARTITION BY g ORDER BY xxhash64({seed}, id)) - w"
    )
    assert to_sorted_tuples(result_df.select("id", "start")) == to_sorted_tuples(
        expected_df
    )
