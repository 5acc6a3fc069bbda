"""Approximate metrics from sketches and hashes, for when exact results need too costly a shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_credit
from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import year_month
from tallybridge.operators.matching import (
    MATCH_KEY,
    credits_with_match_key,
    entries_with_match_key,
)
from tallybridge.plans.hot_keys import target_parallelism
from tallybridge.plans.joins import broadcast_if_small, lookup_join
from tallybridge.plans.storage import checkpoint_to_storage
from tallybridge.schemas import MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts below this have at most 15 significant digits, so they round-trip through a double.
_EXACT_IN_DOUBLE = 10**9


def active_clients(postings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct depositors per bank (default error: about 0.8%)."""
    client_sketch = F.hll_sketch_agg(F.xxhash64("client_name"), precision_bits)
    cumulative_window = Window.partitionBy("provider_name").orderBy("year_month")
    return (
        _limit_partitions(postings)
        .filter(
            is_credit() & all_not_null(["client_name", "provider_name", "datetime"])
        )
        .groupBy("provider_name", year_month("datetime").alias("year_month"))
        .agg(F.count("*").alias("n_credits"), client_sketch.alias("clients"))
        .withColumn(
            "clients_to_date", F.hll_union_agg("clients").over(cumulative_window)
        )
        .withColumns(
            {
                f"n_{name}": _estimate_from_sketch(name)
                for name in ("clients", "clients_to_date")
            }
        )
        .drop("clients", "clients_to_date")
    )


def deposit_quantiles(postings: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Compute approximate credit quantiles per bank and currency.

    Each quantile is an actual credit amount, with a relative rank error of at most ``1 / accuracy``.
    """
    group_cols = ["provider_name", "currency"]
    credits = _limit_partitions(postings).filter(is_credit() & all_not_null(group_cols))
    credit_as_double = F.col("credit").cast("double")
    stats = checkpoint_to_storage(
        credits.groupBy(*group_cols).agg(
            F.count("*").alias("n_credits"),
            F.max("credit").alias("largest"),
            F.percentile_approx(
                credit_as_double, list(QUANTILES.values()), accuracy
            ).alias("sizes"),
        )
    )
    quantiles = {name: F.col("sizes")[i] for i, name in enumerate(QUANTILES)}
    if stats.filter(F.array_max("sizes") >= _EXACT_IN_DOUBLE).isEmpty():
        result = stats.withColumns(
            {name: value.cast(MONEY) for name, value in quantiles.items()}
        )
    else:
        exact_amounts = [
            F.min(F.when(credit_as_double == quantiles[name], F.col("credit"))).alias(
                name
            )
            for name in quantiles
        ]
        result = credits.join(broadcast_if_small(stats), group_cols)
        result = result.groupBy(*group_cols, "n_credits", "largest").agg(*exact_amounts)
    return result.select(*group_cols, "n_credits", *QUANTILES, "largest")


def heavy_hitter_clients(postings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all clients with at least ``min_share`` of a bank's postings.

    Clients just below the threshold may also be included. A frequent-items sketch per bank limits
    the error of each count to a twentieth of that share.
    """
    share_threshold = 0.9 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = int(50 / min_share)
    top_clients = F.call_function(
        "approx_top_k", F.col("client_name"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        _limit_partitions(postings)
        .filter(all_not_null(["provider_name", "client_name"]))
        .groupBy("provider_name")
        .agg(top_clients.alias("leaders"), F.count("*").alias("n_bank_postings"))
        .select(
            "provider_name",
            F.inline("leaders").alias("client_name", "n_postings"),
            "n_bank_postings",
        )
        .filter(F.col("n_postings") >= F.col("n_bank_postings") * share_threshold)
    )


def screen_missing_credits(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Find credits missing from the register with an anti join on 8-byte match key hashes.

    There are no false positives. A missing credit goes undetected only if its hash collides with
    an entry's.
    """
    credits = credits_with_match_key(postings).select(
        _match_key_hash(), "posting_id", "provider_name", "currency", "credit"
    )
    entry_hashes = (
        entries_with_match_key(entries)
        .filter(all_not_null(MATCH_KEY))
        .select(_match_key_hash())
        .distinct()
    )
    missing = lookup_join(
        credits, entry_hashes, ["fingerprint"], "left_anti", row_id="posting_id"
    )
    return missing.drop("fingerprint")


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges all partial sketches of a group."""
    return df.coalesce(4 * target_parallelism(df.sparkSession))


def _estimate_from_sketch(sketch_col: str) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The sketch is first unioned with itself, because an unmerged sketch's estimate depends on
    input order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def _match_key_hash() -> Column:
    return F.when(all_not_null(MATCH_KEY), F.xxhash64(*MATCH_KEY)).alias("fingerprint")
