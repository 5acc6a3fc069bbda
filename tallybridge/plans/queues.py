"""FIFO and LIFO matching over groups of any size, using running counts instead of iteration.

Each row either *opens* an item (push) or closes an open one (pop). A closing row is unmatched if
no item is open.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.plans.sequences import (
    previous_non_null,
    running_count,
    running_min,
    running_sum,
    build_sequences,
)
from tallybridge.plans.storage import checkpoint_to_storage


def match_fifo(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    opens: Column,
    value: Column,
) -> DataFrame:
    """Return each opening row's ``keys``, its value as ``opened``, and its match's as ``closed``.

    The k-th matched closing row closes the k-th item. A closing row is unmatched if it takes the
    running balance (opens minus closes) to a new minimum, so that minimum also tracks the number
    of unmatched closing rows so far.
    """
    delta = F.when(opens, 1).otherwise(-1)
    balance = F.col("_height")
    min_balance = F.col("_low")
    n_opened = F.col("_n_opened")
    running_totals = (
        build_sequences(df, keys, order)
        .scan(_height=running_sum(delta), _n_opened=running_count(opens))
        .scan(_low=running_min(balance - delta))
    )
    match_index = F.when(opens, n_opened).otherwise(n_opened - balance + min_balance)
    return (
        running_totals.rows.filter(balance >= min_balance)
        .groupBy(*keys, match_index.alias("_turn"))
        .agg(
            F.max(F.when(opens, value)).alias("opened"),
            F.max(F.when(~opens, value)).alias("closed"),
        )
        .drop("_turn")
    )


def match_lifo(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    opens: Column,
    value: Column,
) -> DataFrame:
    """Return each closing row with its opening row's value as ``opened``, or null if unmatched.

    Rows at the same stack depth alternate between opening and closing, so each closing row matches
    the previous row at its depth.
    """
    running_totals = build_sequences(df, keys, order).scan(
        _level=running_sum(F.when(opens, 1).otherwise(-1))
    )
    with_depth = running_totals.rows.withColumn(
        "_level", F.col("_level") + (~opens).cast("int")
    )
    by_depth = build_sequences(
        checkpoint_to_storage(with_depth), [*keys, "_level"], order
    )
    return (
        by_depth.scan(opened=previous_non_null(F.when(opens, value)))
        .rows.filter(~opens)
        .drop("_level")
    )
