"""Trace deposit reversals, which banks post as negative credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_credit, is_income
from tallybridge.functions.nulls import all_not_null
from tallybridge.operators.matching import (
    MATCH_KEY,
    PAYMENT_KEY,
    entries_with_match_key,
    aggregate_by_match_key,
)
from tallybridge.plans.joins import lookup_join, prefilter_by_keys
from tallybridge.plans.queues import match_lifo
from tallybridge.plans.storage import checkpoint_to_storage


def trace_reversals(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each reversal to the deposit it cancels and that deposit's first income entry.

    A reversal cancels its account's latest unreversed deposit of the same amount (LIFO). Postings
    resent with the same transaction id are deduplicated. ``status`` is 'no_deposit', 'unbooked'
    or 'booked'; 'booked' means the register shows income that the company no longer has.
    """
    valid_postings = postings.withColumn("amount", F.abs("credit"))
    valid_postings = valid_postings.filter(
        all_not_null(MATCH_KEY) & (F.col("amount") > 0)
    )
    reversal_keys = checkpoint_to_storage(
        valid_postings.filter(~is_credit()).select(*PAYMENT_KEY).distinct()
    )

    transaction_id = F.nullif("transaction_id", F.lit(""))
    fallback_id = F.when(transaction_id.isNull(), F.col("posting_id"))
    deduplicated = checkpoint_to_storage(
        prefilter_by_keys(valid_postings, reversal_keys, PAYMENT_KEY)
        .groupBy(*MATCH_KEY, "credit", transaction_id, fallback_id)
        .agg(F.min("posting_id").alias("posting_id"))
        .select(*MATCH_KEY, "credit", "posting_id")
    )
    order_by = ["datetime", ~is_credit(), "posting_id"]
    deposit = F.struct("posting_id", "datetime")
    reversals = match_lifo(deduplicated, PAYMENT_KEY, order_by, is_credit(), deposit)
    with_deposit_time = checkpoint_to_storage(
        reversals.withColumn("datetime", F.col("opened.datetime"))
    )

    income = prefilter_by_keys(
        entries_with_match_key(entries).filter(is_income()), reversal_keys, PAYMENT_KEY
    )
    first_entries = aggregate_by_match_key(income, F.min("entry_id").alias("entry_id"))
    status = (
        F.when(F.col("opened").isNull(), "no_deposit")
        .when(F.col("entry_id").isNull(), "unbooked")
        .otherwise("booked")
    )
    return lookup_join(
        with_deposit_time, first_entries, MATCH_KEY, row_id="posting_id"
    ).select(
        F.col("posting_id").alias("reversal_id"),
        *PAYMENT_KEY,
        F.col("opened.posting_id").alias("deposit_id"),
        "entry_id",
        status.alias("status"),
    )
