"""Streaming reconciliation of statements and register entries, which may arrive in either order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tallybridge.functions.nulls import all_not_null
from tallybridge.operators.matching import (
    MATCH_KEY,
    credits_with_match_key,
    entries_with_match_key,
    union_credits_and_entries,
    with_provider_labels,
)
from tallybridge.plans.joins import join_many_to_many, prefilter_by_keys
from tallybridge.schemas import ID, MONEY, TIME, schema_of
from tallybridge.streaming.journal import (
    Journal,
    booking_month,
    key_bucket,
    build_pushdown_filters,
)
from tallybridge.streaming.running import AVAILABLE_NOW, Trigger, start

_MATCH_SCHEMA = schema_of(
    posting_id=ID,
    entry_id=ID,
    credit=MONEY,
    matched_at=TIME,
    is_present_in_register=BooleanType(),
)


def start_reconciliation(
    postings: DataFrame,
    entries: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each match to ``matches`` as soon as both its credit and its entry have arrived.

    Credits are retained in ``item_journal`` indefinitely, so late entries can still match them.
    """
    items = union_credits_and_entries(
        credits_with_match_key(postings).withColumn("has_id", F.lit(False)),
        entries_with_match_key(with_provider_labels(entries))
        .filter(all_not_null(MATCH_KEY))
        .withColumn("has_id", F.col("transaction_id").isNotNull()),
        keep=["loaded_at", "has_id", booking_month(), key_bucket(MATCH_KEY)],
    )
    writer = items.writeStream.foreachBatch(
        partial(absorb_items, output_dir=output_dir)
    )
    return start(writer, output_dir, "matches", trigger)


def absorb_items(batch: DataFrame, batch_no: int, output_dir: str) -> None:
    """Write all matches involving rows from this micro-batch. Idempotent on replay."""
    spark = batch.sparkSession
    journal = Journal(spark, f"{output_dir}/item_journal", batch.schema)
    new_items = journal.record(batch, batch_no)
    month_filter, bucket_filter = build_pushdown_filters(new_items)
    prior_items = prefilter_by_keys(
        journal.before(batch_no).filter(month_filter & bucket_filter),
        new_items,
        MATCH_KEY,
    )

    def find_matches(credits: DataFrame, entries: DataFrame) -> DataFrame:
        bank_credits = credits.filter("is_credit").select(
            *MATCH_KEY,
            F.col("item_id").alias("posting_id"),
            F.col("loaded_at").alias("banked_at"),
        )
        register_entries = entries.filter("NOT is_credit").withColumnRenamed(
            "item_id", "entry_id"
        )
        id_cols = {"left_id": "posting_id", "right_id": "entry_id"}
        return join_many_to_many(
            bank_credits, register_entries, MATCH_KEY, "inner", **id_cols
        ).select(
            "posting_id",
            "entry_id",
            "amount",
            F.greatest("banked_at", "loaded_at"),
            "has_id",
        )

    matches = (
        find_matches(new_items, new_items.union(prior_items))
        .union(find_matches(prior_items, new_items))
        .toDF(*_MATCH_SCHEMA.names)
    )
    Journal(spark, f"{output_dir}/matches", _MATCH_SCHEMA).record(matches, batch_no)


def read_current_reconciliation(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all matches so far, plus one row with a null ``entry_id`` per unmatched credit."""
    matches = Journal(spark, f"{output_dir}/matches", _MATCH_SCHEMA).read()
    item_schema = schema_of(is_credit=BooleanType(), item_id=ID, amount=MONEY)
    items = Journal(spark, f"{output_dir}/item_journal", item_schema).read()
    credits = items.filter("is_credit").select(
        F.col("item_id").alias("posting_id"),
        F.col("amount").alias("credit"),
        F.lit(False).alias("is_present_in_register"),
    )
    unmatched = credits.join(
        matches.select("posting_id").distinct(), "posting_id", "left_anti"
    )
    return matches.unionByName(unmatched, allowMissingColumns=True)
