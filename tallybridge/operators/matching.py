"""Exact matching of bank credits to register entries.

The two sources have no common id. A credit matches an entry if client, bank, currency, amount and
timestamp are all exactly equal; nulls never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import (
    account_holder,
    is_credit,
    is_income,
    provider_or_default,
)
from tallybridge.functions.nulls import all_not_null
from tallybridge.operators.sweeps import ACCOUNT_KEY
from tallybridge.plans.joins import lookup_join
from tallybridge.plans.sequences import group_aggregate, build_sequences
from tallybridge.plans.storage import checkpoint_to_storage

PAYMENT_KEY = (*ACCOUNT_KEY, "amount")

# The timestamp comes first because it is nearly unique, which makes sorting by this key much faster.
MATCH_KEY = ("datetime", *PAYMENT_KEY)


def credits_with_match_key(postings: DataFrame) -> DataFrame:
    """Return the credit postings with all ``MATCH_KEY`` columns."""
    return postings.filter(is_credit()).withColumn("amount", F.col("credit"))


def entries_with_match_key(entries: DataFrame) -> DataFrame:
    """Return the entries with all ``MATCH_KEY`` columns."""
    return entries.withColumn("client_name", account_holder())


def with_provider_labels(entries: DataFrame) -> DataFrame:
    """Fill missing providers with a default label, so grouping by provider keeps those entries."""
    return entries.withColumn("provider_name", provider_or_default())


def aggregate_by_match_key(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per fully non-null match key, so joining to the result never fans out."""
    valid_rows = df.filter(all_not_null(MATCH_KEY))
    if aggregates:
        return valid_rows.groupBy(*MATCH_KEY).agg(*aggregates)
    return valid_rows.select(*MATCH_KEY).distinct()


def credits_with_matches(
    postings: DataFrame, entries: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per credit with aggregates over its matching entries (null if unmatched)."""
    entry_aggregates = aggregate_by_match_key(
        entries_with_match_key(entries), *aggregates
    )
    return lookup_join(
        credits_with_match_key(postings),
        entry_aggregates,
        MATCH_KEY,
        row_id="posting_id",
    )


def find_unmatched_credits(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the credits that match no entry of any type."""
    entry_keys = aggregate_by_match_key(entries_with_match_key(entries))
    return lookup_join(
        credits_with_match_key(postings),
        entry_keys,
        MATCH_KEY,
        "left_anti",
        row_id="posting_id",
    )


def find_unmatched_income(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the income entries that match no credit."""
    credit_keys = aggregate_by_match_key(credits_with_match_key(postings))
    income = entries_with_match_key(entries).filter(is_income())
    return lookup_join(income, credit_keys, MATCH_KEY, "left_anti", row_id="entry_id")


def union_credits_and_entries(
    credits: DataFrame, entries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union keyed credits and entries into *items*: ``is_credit``, ``item_id`` and the match key."""

    def to_items(df: DataFrame, from_bank: bool, id_col: str) -> DataFrame:
        credit_flag = F.lit(from_bank).alias("is_credit")
        return df.select(credit_flag, F.col(id_col).alias("item_id"), *MATCH_KEY, *keep)

    return to_items(credits, True, "posting_id").unionByName(
        to_items(entries, False, "entry_id")
    )


def find_unmatched_items(
    postings: DataFrame, entries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the credits and income entries that have no exact match, as items.

    Both sides are checked in a single shuffle. The result is checkpointed because callers read it
    repeatedly.
    """
    items = union_credits_and_entries(
        credits_with_match_key(postings).withColumn("needs_match", F.lit(True)),
        entries_with_match_key(entries).withColumn("needs_match", is_income()),
        keep=["needs_match", *keep],
    ).filter(F.col("needs_match") | all_not_null(MATCH_KEY))
    credit_flag = F.col("is_credit")
    sequences = build_sequences(items, MATCH_KEY, ["item_id"]).scan(
        any_credit=group_aggregate(F.max, credit_flag),
        all_credits=group_aggregate(F.min, credit_flag),
    )
    is_matched = all_not_null(MATCH_KEY) & F.col("any_credit") & ~F.col("all_credits")
    unmatched = sequences.rows.filter(F.col("needs_match") & ~is_matched)
    return checkpoint_to_storage(
        unmatched.select("is_credit", "item_id", *MATCH_KEY, *keep)
    )
