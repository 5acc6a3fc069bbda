"""Queries for late-arriving, duplicate and amended records, and incremental table updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybridge.functions.times import timestamp_literal
from tallybridge.jobs import dashboard_feed, posting_table
from tallybridge.operators import versions
from tallybridge.queries.defaults import COMPANY, LATEST_LOAD, resolve_output_folder
from tallybridge.sinks.datasets import write_parquet
from tallybridge.sources.tables import read_postings_and_entries, read_table


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bank transactions, distinguishing exact copies from conflicting versions."""
    return versions.find_duplicate_transactions(
        read_table(spark, data_dir, "bank_postings")
    )


def register_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of register transactions, with a validity period per version."""
    history = versions.build_version_history(
        read_table(spark, data_dir, "register_entries")
    )
    return write_parquet(
        history, resolve_output_folder(spark, output_dir), "register_history"
    )


def upsert_bank_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = LATEST_LOAD,
) -> DataFrame:
    """Build the persistent postings table from earlier loads, then upsert the latest load."""
    output_dir = resolve_output_folder(spark, output_dir)
    postings = read_table(spark, data_dir, "bank_postings")
    is_prior_load = F.col("loaded_at") < timestamp_literal(since)
    posting_table.merge_postings(postings.filter(is_prior_load), output_dir)
    return posting_table.merge_postings(postings.filter(~is_prior_load), output_dir)


def refresh_monthly_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    company: str = COMPANY,
    since: str = LATEST_LOAD,
) -> DataFrame:
    """Refresh the stored dashboard feed with the latest load and report which rows changed.

    If the feed does not exist in the output directory, it is first built from the earlier loads.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    source_dfs = read_postings_and_entries(spark, data_dir)
    tariffs = read_table(spark, data_dir, "tariffs")
    if not dashboard_feed.get_feed_table(spark, output_dir).is_created():
        prior_dfs = [
            df.filter(F.col("loaded_at") < timestamp_literal(since))
            for df in source_dfs
        ]
        dashboard_feed.build_feed(*prior_dfs, tariffs, company, output_dir)
    return dashboard_feed.refresh_feed(*source_dfs, tariffs, company, output_dir, since)
