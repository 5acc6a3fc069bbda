"""Maintain the monthly base as an incrementally refreshed table.

New rows can affect other months in two ways. A late-arriving sweep changes the fee of the
preceding credit, which may be in an earlier month. A changed fee also propagates to every entry
with the same transaction id, regardless of month. A refresh traces both dependencies from the new
rows and shuffles only the affected accounts and ids.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import timestamp_literal
from tallybridge.operators.ledger import (
    ALL_TYPES,
    BASE_KEY,
    BASE_MEASURES,
    monthly_base,
    with_totals,
)
from tallybridge.operators.matching import (
    MATCH_KEY,
    credits_with_match_key,
    entries_with_match_key,
    with_provider_labels,
)
from tallybridge.operators.sweeps import ACCOUNT_KEY, with_sweep_fees
from tallybridge.plans.joins import prefilter_by_keys
from tallybridge.plans.storage import checkpoint_to_storage
from tallybridge.schemas import TEXT, TIME, TOTAL, schema_of
from tallybridge.sinks.standing import PartitionedTable, distinct_periods

_SCHEMA = schema_of(
    **dict.fromkeys(BASE_KEY, TEXT),
    **dict.fromkeys(BASE_MEASURES, TOTAL),
    row_state=TEXT,
    state_since=TIME,
    loaded_through=TIME,
)

# A bank's monthly price is counted once regardless of entry count. All other types are additive.
_PRICE = "outcome_service_banks"
_ADDITIVE = [name for name in ALL_TYPES if name != _PRICE]


def get_feed_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the month-partitioned feed. Each row stores its last refresh state and watermark."""
    return PartitionedTable(spark, output_dir, "dashboard_feed", _SCHEMA, "year_month")


def build_feed(
    postings: DataFrame,
    entries: DataFrame,
    tariffs: DataFrame,
    company: str,
    output_dir: str,
) -> None:
    """Build the monthly base from all input rows and write it to the feed table."""
    initial_metadata = {
        "row_state": F.lit("same"),
        "state_since": F.lit(None).cast(TIME),
        "loaded_through": timestamp_literal(_latest("loaded_at", postings, entries)),
    }
    base = monthly_base(postings, entries, tariffs, company)
    get_feed_table(postings.sparkSession, output_dir).replace_periods(
        base.withColumns(initial_metadata)
    )


def refresh_feed(
    postings: DataFrame,
    entries: DataFrame,
    tariffs: DataFrame,
    company: str,
    output_dir: str,
    since: str,
) -> DataFrame:
    """Incrementally update the feed with rows loaded since its last refresh, and return it.

    Only months with changed measures are overwritten. The watermark is saved in the same write,
    so no load is applied twice. Rebuild the feed if the tariffs change.

    ``row_state`` is 'new', 'changed' or 'same', cumulative over refreshes with the same ``since``.
    """
    feed = get_feed_table(postings.sparkSession, output_dir)
    watermark = _latest("loaded_through", feed.read())
    is_new = (
        F.col("loaded_at") > timestamp_literal(watermark) if watermark else F.lit(True)
    )
    row_state = F.when(
        F.col("state_since") == timestamp_literal(since), F.col("row_state")
    ).otherwise("same")
    if new_watermark := _latest(
        "loaded_at", postings.filter(is_new), entries.filter(is_new)
    ):
        affected_dfs = _get_affected_rows(postings, entries, is_new)
        previous_base = monthly_base(
            *[df.filter(~is_new) for df in affected_dfs], tariffs, company
        )
        retractions = previous_base.withColumns(
            {name: -F.col(name) for name in _ADDITIVE}
        )
        deltas = monthly_base(*affected_dfs, tariffs, company).union(retractions)
        updated_df = checkpoint_to_storage(
            _apply_deltas(feed.read().withColumn("row_state", row_state), deltas)
        )
        if changed_months := distinct_periods(
            updated_df.filter("has_moved"), "year_month"
        ):
            metadata = {
                "state_since": timestamp_literal(since),
                "loaded_through": timestamp_literal(new_watermark),
            }
            replacement_df = updated_df.filter(F.col("year_month").isin(changed_months))
            feed.replace_periods(replacement_df.withColumns(metadata))
    return feed.read().select(*BASE_KEY, *BASE_MEASURES, row_state.alias("row_state"))


def _latest(time_col: str, *dfs: DataFrame) -> str | None:
    timestamps = reduce(DataFrame.union, [df.select(time_col) for df in dfs])
    return timestamps.agg(F.max(time_col).cast("string")).first()[0]


def _get_affected_rows(
    postings: DataFrame, entries: DataFrame, is_new: Column
) -> list[DataFrame]:
    """Find a superset of the affected entries, and the postings that determine their fees.

    Entries sharing a transaction id are selected together, so any extra ones yield a zero delta.
    """
    postings = postings.drop("account_name", "transaction_id", "description")
    postings = postings.filter(all_not_null(ACCOUNT_KEY)).withColumn("is_new", is_new)
    entries = entries_with_match_key(with_provider_labels(entries.drop("commentary")))

    def get_account_postings(df: DataFrame) -> DataFrame:
        accounts = checkpoint_to_storage(df.select(*ACCOUNT_KEY).distinct())
        return checkpoint_to_storage(prefilter_by_keys(postings, accounts, ACCOUNT_KEY))

    postings_with_fees = with_sweep_fees(
        get_account_postings(postings.filter(is_new)), also_next=["is_new"]
    )
    changed_keys = checkpoint_to_storage(
        credits_with_match_key(postings_with_fees)
        .filter("is_new OR next.is_new")
        .select(*MATCH_KEY)
    )
    entries_to_rematch = prefilter_by_keys(entries, changed_keys, MATCH_KEY).union(
        entries.filter(is_new)
    )
    has_id = F.col("transaction_id").isNotNull()
    affected_ids = checkpoint_to_storage(
        entries_to_rematch.filter(has_id).select("transaction_id").distinct()
    )
    same_id_entries = prefilter_by_keys(
        entries.filter(has_id), affected_ids, ["transaction_id"]
    )
    affected_entries = checkpoint_to_storage(
        same_id_entries.union(entries.filter(is_new & ~has_id))
    )
    return [get_account_postings(affected_entries), affected_entries]


def _apply_deltas(existing_df: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas to the existing rows and update ``row_state``."""
    measures = F.struct(*BASE_MEASURES)
    merged_df = (
        existing_df.withColumn("was", measures)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*BASE_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in _ADDITIVE],
            *[F.max(name).alias(name) for name in (_PRICE, "was", "row_state")],
        )
    )
    has_changed = ~F.col("was").eqNullSafe(measures)
    row_state = (
        F.when(F.col("was").isNull() | (F.col("row_state") == "new"), "new")
        .when(has_changed, "changed")
        .otherwise(F.col("row_state"))
    )
    return with_totals(merged_df).withColumns(
        {"has_moved": has_changed, "row_state": row_state}
    )
