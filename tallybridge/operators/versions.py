"""Deduplication and version history for transactions that are re-delivered or corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.nulls import is_true, row_digest
from tallybridge.plans.sequences import (
    next_non_null,
    group_count,
    previous_non_null,
    running_count,
    build_sequences,
)
from tallybridge.schemas import REGISTER_FIELDS, STATEMENT_FIELDS

# Banks assign transaction ids independently, so an id is unique only within its bank.
BANK_TRANSACTION_KEY = ("provider_name", "transaction_id")

# String aggregates use sort-based aggregation, which is much faster with the near-unique id first.
_ID_FIRST_KEY = ("transaction_id", "provider_name")

_POSTING_DETAILS = tuple(
    name for name in STATEMENT_FIELDS if name not in BANK_TRANSACTION_KEY
)


def has_transaction_key() -> Column:
    """Return whether a posting has a non-empty provider name and transaction id. Never null."""
    return is_true((F.col("provider_name") != "") & (F.col("transaction_id") != ""))


def find_duplicate_transactions(postings: DataFrame) -> DataFrame:
    """Return bank transactions with multiple postings, and the fields that differ between them."""

    def name_if_differing(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    differing_fields = F.array_compact(
        F.array(*map(name_if_differing, sorted(_POSTING_DETAILS)))
    )
    has_key = F.col("provider_name").isNotNull() & (F.col("transaction_id") != "")
    return (
        build_sequences(postings.filter(has_key), _ID_FIRST_KEY, ["posting_id"])
        .scan(n_postings=group_count())
        .rows.filter(F.col("n_postings") >= 2)
        .groupBy(*BANK_TRANSACTION_KEY, "n_postings", *_POSTING_DETAILS)
        .agg(F.min("posting_id").alias("posting_id"))
        .groupBy(*BANK_TRANSACTION_KEY, "n_postings")
        .agg(
            F.count("*").alias("n_versions"),
            F.min("posting_id").alias("first_posting_id"),
            differing_fields.alias("differing_fields"),
        )
    )


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Return each bank transaction's most recently loaded posting and its first load time."""
    latest = F.max(F.struct("loaded_at", "posting_id", *_POSTING_DETAILS))
    return (
        postings.groupBy(*_ID_FIRST_KEY)
        .agg(latest.alias("latest"), F.min("loaded_at").alias("first_loaded_at"))
        .select(*BANK_TRANSACTION_KEY, "latest.*", "first_loaded_at")
    )


def deduplicate_records(df: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate on all columns except ``row_id`` and ``loaded_at``, keeping the lowest id."""
    return df.groupBy(df.drop(row_id, "loaded_at").columns).agg(
        F.min(row_id).alias(row_id)
    )


def build_version_history(entries: DataFrame) -> DataFrame:
    """Return one row per version of each register transaction, with its validity period (SCD2).

    Consecutive duplicates do not create a new version, but reverting to earlier values does.
    """
    digest = row_digest(name for name in REGISTER_FIELDS if name != "transaction_id")
    content_hash = F.col("content")
    is_new_version = ~content_hash.eqNullSafe(F.col("content_before"))
    hashed_entries = entries.filter(F.col("transaction_id").isNotNull()).withColumn(
        "content", digest
    )
    return (
        build_sequences(hashed_entries, ["transaction_id"], ["loaded_at", "entry_id"])
        .scan(content_before=previous_non_null(content_hash))
        .scan(
            version_no=running_count(is_new_version),
            valid_to=next_non_null(F.when(is_new_version, F.col("loaded_at"))),
        )
        .rows.filter(is_new_version)
        .select(
            "transaction_id",
            F.col("version_no").cast("int"),
            "entry_id",
            "amount",
            F.col("loaded_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
