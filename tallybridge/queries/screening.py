"""Approximate aggregations, screening checks and audit sampling."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators import estimates, selection
from tallybridge.sources.tables import read_postings_and_entries, read_table


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of depositing clients per bank."""
    return estimates.active_clients(read_table(spark, data_dir, "bank_postings"))


def approx_deposit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deposit amount quantiles per bank and currency."""
    return estimates.deposit_quantiles(read_table(spark, data_dir, "bank_postings"))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter clients in each bank's postings."""
    return estimates.heavy_hitter_clients(read_table(spark, data_dir, "bank_postings"))


def approx_missing_credit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a fast approximate check for credits that are definitely missing from the register."""
    return estimates.screen_missing_credits(*read_postings_and_entries(spark, data_dir))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample of credits with probability proportional to size."""
    return selection.sample_by_value(read_table(spark, data_dir, "bank_postings"))


def unusual_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier credits far above the client's median deposit."""
    return selection.find_outlier_credits(read_table(spark, data_dir, "bank_postings"))
