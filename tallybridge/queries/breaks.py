"""Queries for resolving reconciliation breaks: items left unmatched by exact matching."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators import breaks, cases, names, pairing, settlement, splits
from tallybridge.operators.matching import find_unmatched_items
from tallybridge.sources.tables import read_postings_and_entries


def reconciliation_break_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unmatched credit by the single field that differs from an unmatched entry."""
    return breaks.classify_breaks(
        find_unmatched_items(*read_postings_and_entries(spark, data_dir))
    )


def split_deposit_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits that the register booked as two smaller entries."""
    return splits.find_split_deposits(
        find_unmatched_items(*read_postings_and_entries(spark, data_dir))
    )


def match_leftovers_closest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched credits and entries one to one, closest in time first."""
    return pairing.match_closest_first(
        find_unmatched_items(*read_postings_and_entries(spark, data_dir))
    )


def ambiguous_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unmatched credits and entries into cases: connected components of candidate matches."""
    return cases.group_into_cases(
        find_unmatched_items(*read_postings_and_entries(spark, data_dir))
    )


def settle_many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match groups of a client's unmatched credits to groups of entries with the same total."""
    return settlement.find_settlements(*read_postings_and_entries(spark, data_dir))


def client_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client name variants in postings and entries, with one canonical name per cluster."""
    return names.cluster_client_names(*read_postings_and_entries(spark, data_dir))
