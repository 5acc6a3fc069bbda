"""Maintain a persistent postings table with the latest version of each bank transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.functions.nulls import is_true
from tallybridge.functions.times import year_month
from tallybridge.operators.versions import (
    BANK_TRANSACTION_KEY,
    has_transaction_key,
    get_latest_postings,
)
from tallybridge.plans.concurrency import run_concurrently
from tallybridge.plans.joins import broadcast_if_small
from tallybridge.plans.storage import checkpoint_to_storage
from tallybridge.schemas import TABLES, TEXT, TIME, schema_of
from tallybridge.sinks.standing import PartitionedTable, distinct_periods

_POSTING_TYPES = {field.name: field.dataType for field in TABLES["bank_postings"]}
_KEY_FIRST_TYPES = {**dict.fromkeys(BANK_TRANSACTION_KEY, TEXT), **_POSTING_TYPES}


def standing_postings(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the postings table. Transactions stay in their original ``load_month`` partition."""
    schema = schema_of(**_KEY_FIRST_TYPES, first_loaded_at=TIME, load_month=TEXT)
    return PartitionedTable(
        spark, output_dir, "standing_postings", schema, "load_month"
    )


def get_rejected_postings_table(
    spark: SparkSession, output_dir: str
) -> PartitionedTable:
    """Return the quarantine table for postings missing a bank or a transaction id."""
    schema = schema_of(**_POSTING_TYPES, load_month=TEXT)
    return PartitionedTable(
        spark, output_dir, "rejected_postings", schema, "load_month"
    )


def merge_postings(postings: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch of postings into the postings table and return its contents.

    Only partitions with inserted or updated rows are rewritten. Batches may arrive in any order,
    and the merge is idempotent.
    """
    spark = postings.sparkSession
    rejected_df = postings.filter(~has_transaction_key()).withColumn(
        "load_month", year_month("loaded_at")
    )
    incoming_df = get_latest_postings(postings.filter(has_transaction_key()))
    incoming_df = incoming_df.withColumn("load_month", year_month("first_loaded_at"))
    table = standing_postings(spark, output_dir)

    def merge() -> None:
        table.replace_periods(
            _merge_changed_partitions(table, incoming_df)
            if table.is_created()
            else incoming_df
        )

    quarantine_table = get_rejected_postings_table(spark, output_dir)
    run_concurrently(
        spark, merge, lambda: quarantine_table.upsert(rejected_df, ["posting_id"])
    )
    return table.read().drop("load_month")


def _merge_changed_partitions(
    table: PartitionedTable, incoming_df: DataFrame
) -> DataFrame:
    """Return the full merged contents of the partitions changed by the incoming rows.

    A newer incoming row replaces the stored row; an older one can only update ``first_loaded_at``.
    The comparison reads only the table's keys and load times.
    """
    join_keys = list(BANK_TRANSACTION_KEY)
    version = F.struct("loaded_at", "posting_id")
    stored_state = F.struct(
        version.alias("version"), "first_loaded_at", "load_month"
    ).alias("stored")
    changes = checkpoint_to_storage(
        incoming_df.join(
            table.read().select(*join_keys, stored_state), join_keys, "left"
        )
        .withColumn(
            "supersedes", F.coalesce(version > F.col("stored.version"), F.lit(True))
        )
        .filter(
            F.col("supersedes")
            | (F.col("first_loaded_at") < F.col("stored.first_loaded_at"))
        )
        .withColumn(
            "first_loaded_at", F.least("first_loaded_at", "stored.first_loaded_at")
        )
        .withColumn("load_month", F.coalesce("stored.load_month", "load_month"))
    )
    change_lookup = changes.select(
        *join_keys, "supersedes", F.col("first_loaded_at").alias("known_since")
    )
    retained_df = (
        table.read(distinct_periods(changes, "load_month"))
        .join(broadcast_if_small(change_lookup), join_keys, "left")
        .filter(~is_true(F.col("supersedes")))
        .withColumn("first_loaded_at", F.coalesce("known_since", "first_loaded_at"))
    )
    columns = table.schema.names
    return retained_df.select(columns).union(
        changes.filter("supersedes").select(columns)
    )
