"""Incrementally update each credit's fee as postings arrive, possibly out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybridge.functions.accounts import is_credit
from tallybridge.operators.sweeps import (
    ACCOUNT_KEY,
    fee_source_column,
    posting_order,
    with_sweep_fees,
)
from tallybridge.plans.joins import prefilter_by_keys
from tallybridge.schemas import ID, MONEY, schema_of
from tallybridge.streaming.journal import (
    Journal,
    booking_month,
    key_bucket,
    build_pushdown_filters,
)
from tallybridge.streaming.running import AVAILABLE_NOW, Trigger, start

_POSTING_COLUMNS = ("posting_id", "datetime", "credit", "debit", "commission")


def get_credit_fees_journal(spark: SparkSession, output_dir: str) -> Journal:
    """Return the journal of each credit's current fee and the posting it was charged on.

    Each batch appends only new or updated fees, and ``read`` returns the latest fee per credit.
    """
    schema = schema_of(posting_id=ID, fee_posting_id=ID, fee=MONEY)
    return Journal(spark, f"{output_dir}/credit_fees", schema, key="posting_id")


def start_fee_transfer(
    postings: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``credit_fees``, recomputing a credit's fee whenever its next posting changes."""
    projected = postings.select(
        *ACCOUNT_KEY, *_POSTING_COLUMNS, booking_month(), key_bucket(ACCOUNT_KEY)
    )
    writer = projected.writeStream.foreachBatch(
        partial(absorb_postings, output_dir=output_dir)
    )
    return start(writer, output_dir, "credit_fees", trigger)


def absorb_postings(batch: DataFrame, batch_no: int, output_dir: str) -> None:
    """Upsert the fees affected by this micro-batch. Idempotent on replay.

    A new posting affects only itself and its predecessor. Adjacent postings are either in the same
    month or are the account's first or last posting in another month. The journal is therefore read
    only for the batch's months and accounts; other months need only their boundary postings.
    """
    spark = batch.sparkSession
    journal = Journal(spark, f"{output_dir}/posting_journal", batch.schema)
    boundary_journal = Journal(spark, f"{output_dir}/month_ends", batch.schema)
    new_postings = journal.record(batch, batch_no)
    new_boundaries = boundary_journal.record(
        _get_month_boundary_postings(new_postings), batch_no
    )
    month_filter, bucket_filter = build_pushdown_filters(new_boundaries)
    history = journal.before(batch_no).filter(month_filter & bucket_filter)
    history = history.union(
        boundary_journal.before(batch_no).filter(~month_filter & bucket_filter)
    )
    prior_postings = prefilter_by_keys(history, new_boundaries, ACCOUNT_KEY)
    postings = new_postings.withColumn("is_new", F.lit(True)).union(
        prior_postings.withColumn("is_new", F.lit(False))
    )
    fee_updates = (
        with_sweep_fees(postings, also_next=["posting_id", "is_new"])
        .filter(is_credit() & (F.col("is_new") | F.col("next.is_new")))
        .select(
            "posting_id", fee_source_column("posting_id").alias("fee_posting_id"), "fee"
        )
    )
    get_credit_fees_journal(spark, output_dir).record(fee_updates, batch_no)


def _get_month_boundary_postings(postings: DataFrame) -> DataFrame:
    """Return the first and last posting per account and month."""
    posting = F.struct(*_POSTING_COLUMNS)
    sort_key = F.struct(*posting_order())
    boundaries = F.array_distinct(
        F.array(F.min_by(posting, sort_key), F.max_by(posting, sort_key))
    )
    account_months = postings.groupBy(*ACCOUNT_KEY, "month", "bucket").agg(
        boundaries.alias("ends")
    )
    return account_months.select(*ACCOUNT_KEY, "month", "bucket", F.inline("ends"))
