"""Row-level reconciliation of bank credits against the register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_income
from tallybridge.functions.nulls import all_not_null, is_true
from tallybridge.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    micros_to_seconds,
)
from tallybridge.operators.matching import (
    MATCH_KEY,
    PAYMENT_KEY,
    credits_with_match_key,
    entries_with_match_key,
    aggregate_by_match_key,
    union_credits_and_entries,
    find_unmatched_income,
    with_provider_labels,
)
from tallybridge.operators.pricing import TARIFF_KEY
from tallybridge.operators.sweeps import credits_with_fees
from tallybridge.plans.joins import join_many_to_many, lookup_join
from tallybridge.plans.sequences import (
    next_non_null,
    running_count,
    running_max,
    build_sequences,
)

ROW_IDS = ("posting_id", "entry_id")

_CREDIT_COLUMNS = ("posting_id", "datetime", *TARIFF_KEY, "commission_banks", "amount")


def reconcile(
    postings: DataFrame, entries: DataFrame, *, keep_credit: bool = False
) -> DataFrame:
    """Left join credits to register entries, leaving entry columns null for unmatched credits.

    ``commission_banks`` is the credit's fee after sweeps. Duplicate match keys fan out. ``amount``
    is the entry's amount, so set ``keep_credit`` to also get the amounts of unmatched credits.
    """
    credits = credits_with_match_key(
        credits_with_fees(
            postings, details=["account_name", "transaction_id", "description"]
        )
    )
    keyed_entries = entries_with_match_key(with_provider_labels(entries)).select(
        *MATCH_KEY,
        "entry_id",
        F.col("transaction_id").alias("transaction_id_register"),
        "provider_id",
        "operation_type",
    )
    pairs = join_many_to_many(
        credits,
        keyed_entries,
        MATCH_KEY,
        left_id="posting_id",
        right_id="entry_id",
        left_distributed_like=credits_with_match_key(postings),
    )
    return pairs.select(
        *ROW_IDS,
        F.col("account_name").alias("account_name_banks"),
        "datetime",
        F.col("transaction_id").alias("transaction_id_banks"),
        "provider_name",
        "client_name",
        "currency",
        F.col("fee").alias("commission_banks"),
        "description",
        "transaction_id_register",
        "provider_id",
        "operation_type",
        F.when(F.col("entry_id").isNotNull(), F.col("amount")).alias("amount"),
        F.col("transaction_id_register").isNotNull().alias("is_present_in_register"),
        *(["credit"] if keep_credit else []),
    )


def reconcile_per_credit(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Reconcile at one row per credit, without enumerating credit/entry pairs.

    ``n_rows`` is the number of rows that ``reconcile`` would return for the credit.
    """
    entry_counts = aggregate_by_match_key(
        entries_with_match_key(with_provider_labels(entries)),
        F.count("*").alias("n_rows"),
        F.count("transaction_id").alias("n_identified"),
    )
    credits = lookup_join(
        credits_with_match_key(credits_with_fees(postings)),
        entry_counts,
        MATCH_KEY,
        row_id="posting_id",
        distributed_like=credits_with_match_key(postings),
    )
    reconciled_cols = {
        "commission_banks": F.col("fee"),
        "amount": F.when(F.col("n_rows").isNotNull(), F.col("amount")),
    }
    return credits.withColumns(reconciled_cols).select(
        *_CREDIT_COLUMNS,
        F.coalesce("n_rows", F.lit(1)).alias("n_rows"),
        is_true(F.col("n_identified") > 0).alias("is_present_in_register"),
    )


def count_rows_per_credit(reconciliation: DataFrame) -> DataFrame:
    """Derive the ``reconcile_per_credit`` result from an existing reconciliation."""
    is_present = F.max("is_present_in_register").alias("is_present_in_register")
    return reconciliation.groupBy(*_CREDIT_COLUMNS).agg(
        F.count("*").alias("n_rows"), is_present
    )


def pair_one_to_one(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Match credits to income entries one-to-one by row number within each match key.

    ``status`` is 'matched', 'bank_only' or 'register_only'.
    """
    items = union_credits_and_entries(
        credits_with_match_key(postings),
        entries_with_match_key(entries).filter(is_income()),
    )
    is_credit = F.col("is_credit")
    numbered = build_sequences(items, MATCH_KEY, ["item_id", "is_credit"]).scan(
        credit_no=running_count(is_credit), entry_no=running_count(~is_credit)
    )
    # Negate entry row numbers when the match key contains nulls, so they never match a credit.
    pair_no = (
        F.when(is_credit, F.col("credit_no"))
        .when(all_not_null(MATCH_KEY), F.col("entry_no"))
        .otherwise(-F.col("entry_no"))
    )
    status = (
        F.when(F.col("entry_id").isNull(), "bank_only")
        .when(F.col("posting_id").isNull(), "register_only")
        .otherwise("matched")
    )
    return (
        numbered.rows.groupBy(*MATCH_KEY, pair_no)
        .agg(
            F.max(F.when(is_credit, F.col("item_id"))).alias("posting_id"),
            F.max(F.when(~is_credit, F.col("item_id"))).alias("entry_id"),
        )
        .select(*ROW_IDS, status.alias("status"), "currency", "amount")
    )


def find_unbacked_income(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Find register income entries with no matching bank credit."""
    return find_unmatched_income(postings, entries).select(
        "entry_id",
        "transaction_id",
        "client_name",
        "provider_name",
        "currency",
        "datetime",
        "amount",
    )


# Event types on a payment's timeline, in tie-break order for equal timestamps.
_WINDOW_OPENS, _ENTRY, _CREDIT, _WINDOW_CLOSES = range(4)


def find_nearest_entries(
    postings: DataFrame, entries: DataFrame, max_seconds: int = 3600
) -> DataFrame:
    """Find each credit's nearest-in-time income entry by payment key, and count the candidates.

    Candidate pairs are never enumerated. Entries, credits and each credit's window bounds become
    events on one timeline. The nearest entry is either the previous or the next entry event, and
    the candidate count is the difference between the running entry counts at the window bounds.
    """
    tolerance_micros = max_seconds * MICROS_PER_SECOND
    income = entries_with_match_key(entries).filter(
        is_income() & all_not_null(MATCH_KEY)
    )

    def make_event(kind: int, offset: int = 0) -> Column:
        return F.struct((F.col("time") + offset).alias("at"), F.lit(kind).alias("kind"))

    credit_events = F.array(
        make_event(_WINDOW_OPENS, -tolerance_micros),
        make_event(_CREDIT),
        make_event(_WINDOW_CLOSES, tolerance_micros),
    )
    item_events = F.when(F.col("is_credit"), credit_events).otherwise(
        F.array(make_event(_ENTRY))
    )
    events = (
        union_credits_and_entries(credits_with_match_key(postings), income)
        .withColumn("time", to_epoch_micros("datetime"))
        .select(*PAYMENT_KEY, "item_id", F.inline(item_events))
    )

    kind, at = F.col("kind"), F.col("at")
    # Invert the id so that the running max picks the latest entry, breaking ties by lowest id.
    recency_key = F.struct(at, F.bitwise_not("item_id").alias("inverted_id"))
    timeline = build_sequences(events, PAYMENT_KEY, ["at", "kind", "item_id"]).scan(
        n_entries=running_count(kind == _ENTRY),
        earlier=running_max(F.when(kind == _ENTRY, recency_key)),
        later=next_non_null(F.when(kind == _ENTRY, F.struct(at, "item_id"))),
    )

    def make_candidate(entry_at: Column, entry_id: Column) -> Column:
        lag = entry_at - at
        candidate = F.struct(
            F.abs(lag).alias("gap"), entry_id.alias("entry_id"), lag.alias("lag")
        )
        return F.when((kind == _CREDIT) & (F.abs(lag) <= tolerance_micros), candidate)

    nearest = F.least(
        make_candidate(F.col("earlier.at"), F.bitwise_not("earlier.inverted_id")),
        make_candidate(F.col("later.at"), F.col("later.item_id")),
    )
    sign = (
        F.when(kind == _WINDOW_CLOSES, 1).when(kind == _WINDOW_OPENS, -1).otherwise(0)
    )
    return (
        timeline.rows.filter(kind != _ENTRY)
        .withColumn("nearest", nearest)
        .groupBy(*PAYMENT_KEY, F.col("item_id").alias("posting_id"))
        .agg(
            F.max("nearest.entry_id").alias("entry_id"),
            micros_to_seconds(F.max("nearest.lag")).alias("lag_seconds"),
            F.sum(sign * F.col("n_entries")).alias("n_candidates"),
        )
        .drop(*PAYMENT_KEY)
    )
