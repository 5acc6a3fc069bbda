"""Attribute sweep fees to deposits.

A bank posts a deposit as a credit and then sweeps it with an equal debit. The fee is usually
charged on the sweep, so it must be moved to the credit before reconciling against the register.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_credit
from tallybridge.functions.amounts import total
from tallybridge.functions.nulls import all_not_null, is_true
from tallybridge.functions.times import (
    day_of,
    to_epoch_micros,
    micros_to_seconds,
    year_month,
)
from tallybridge.plans.queues import match_fifo
from tallybridge.plans.sequences import with_next

ACCOUNT_KEY = ("client_name", "provider_name", "currency")


def posting_order() -> list[Column]:
    """Return the sort order of postings within an account: by time (nulls last), then by id."""
    return [F.col("datetime").isNull(), F.col("datetime"), F.col("posting_id")]


def with_sweep_fees(postings: DataFrame, also_next: Sequence[str] = ()) -> DataFrame:
    """Add ``next``, ``fee_moved`` and ``fee`` to every posting.

    ``next`` holds the debit, commission and ``also_next`` columns of the account's next posting,
    regardless of the time gap. It is null for the last posting and for an incomplete account key.
    ``fee`` is the next posting's commission if its debit equals this credit, and this posting's
    commission otherwise. Filtering by month or direction beforehand would change the result.
    """
    return (
        with_next(
            postings, ACCOUNT_KEY, posting_order(), ["debit", "commission", *also_next]
        )
        .withColumn("next", F.when(all_not_null(ACCOUNT_KEY), F.col("next")))
        .withColumn("fee_moved", is_true(F.col("credit") == F.col("next.debit")))
        .withColumn("fee", fee_source_column("commission"))
    )


def fee_source_column(name: str) -> Column:
    """Return a column from the fee-bearing posting: the sweep if there is one, else the credit."""
    return F.when(F.col("fee_moved"), F.col("next")[name]).otherwise(F.col(name))


def credits_with_fees(postings: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Return the credits with their id, account key, time, ``fee`` and ``details`` columns."""
    # Debits are needed only for ordering and fees, so null out their details to shrink the shuffle.
    pruned = postings.withColumns(
        {name: F.when(is_credit(), F.col(name)) for name in details}
    )
    credits = with_sweep_fees(pruned).filter(is_credit())
    return credits.select(
        "posting_id", *ACCOUNT_KEY, "datetime", "credit", "fee", *details
    )


def fee_transfers(postings: DataFrame) -> DataFrame:
    """Return each posting's fee, the next debit and commission, and whether the fee was moved."""
    return with_sweep_fees(postings).select(
        "posting_id",
        F.col("next.debit").alias("next_debit"),
        F.col("next.commission").alias("next_commission"),
        "fee_moved",
        "fee",
    )


def summarize_sweep_delays(postings: DataFrame) -> DataFrame:
    """Aggregate unswept amounts and sweep delays by month, bank and currency.

    A debit matches its account's oldest unmatched credit of the same amount posted at or before
    it, regardless of intervening postings. A credit swept in several parts counts as unswept.
    Duplicates are included; postings with a null time or an incomplete account key are excluded.
    """
    unpivoted = F.stack(F.lit(2), F.lit(False), "credit", F.lit(True), "debit")
    movements = (
        postings.filter(all_not_null([*ACCOUNT_KEY, "datetime"]))
        .select(
            *ACCOUNT_KEY,
            "datetime",
            "posting_id",
            unpivoted.alias("is_debit", "amount")
        )
        .filter(F.col("amount") > 0)
    )
    credits = match_fifo(
        movements,
        [*ACCOUNT_KEY, "amount"],
        ["datetime", "is_debit", "posting_id"],
        opens=~F.col("is_debit"),
        value=F.col("datetime"),
    )
    delay = micros_to_seconds(to_epoch_micros("closed") - to_epoch_micros("opened"))
    month = year_month("opened").alias("year_month")
    return credits.groupBy(month, "provider_name", "currency").agg(
        F.count("*").alias("n_credits"),
        F.count("closed").alias("n_swept"),
        F.count_if(day_of("closed") > day_of("opened")).alias("n_overnight"),
        total("amount", F.col("closed").isNull()).alias("unswept_credit"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
