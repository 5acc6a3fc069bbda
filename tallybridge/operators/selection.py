"""Select credits for manual review through audit sampling and outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_credit
from tallybridge.functions.amounts import rounded_quotient
from tallybridge.functions.nulls import all_not_null
from tallybridge.plans.sequences import (
    Sequences,
    group_aggregate,
    group_count,
    running_count,
    running_sum,
    build_sequences,
)
from tallybridge.schemas import MONEY, TOTAL


def sample_by_value(postings: DataFrame, n_intervals: int = 100) -> DataFrame:
    """Draw a deterministic monetary unit sample, weighting each credit by its amount.

    Each currency's cumulative credit total, in id order, is divided into ``n_intervals`` equal
    intervals. A credit gets one hit for each interval midpoint within its cumulative range.
    """
    credit = F.col("credit")
    running_total = F.col("running_total")
    credits = postings.filter(is_credit() & F.col("currency").isNotNull())
    with_totals = build_sequences(credits, ["currency"], ["posting_id"]).scan(
        running_total=running_sum(credit), grand_total=group_aggregate(F.sum, credit)
    )

    def count_hits_up_to(position: Column) -> Column:
        return rounded_quotient(position * n_intervals, F.col("grand_total"))

    n_hits = (
        count_hits_up_to(running_total) - count_hits_up_to(running_total - credit)
    ).cast("int")
    return with_totals.rows.select(
        "posting_id",
        "currency",
        "credit",
        running_total.cast(TOTAL),
        n_hits.alias("n_hits"),
    ).filter(F.col("n_hits") > 0)


def find_outlier_credits(
    postings: DataFrame, min_credits: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Find credits more than ``mad_threshold`` MADs above the median for their client and currency.

    Both the median and the median absolute deviation (MAD) are exact. Groups with fewer than
    ``min_credits`` credits or a MAD of 0 are skipped.
    """
    client_key = ("client_name", "currency")
    credit, mad = F.col("credit"), F.col("spread")
    deviation = (credit - F.col("typical")).cast(MONEY)
    credits = postings.filter(is_credit() & all_not_null(client_key)).select(
        "posting_id", *client_key, "credit"
    )
    by_amount = _with_median(
        build_sequences(credits, client_key, [credit, "posting_id"]), credit, "typical"
    )
    by_deviation = _with_median(
        by_amount.reorder(F.abs(deviation), "posting_id"), F.abs(deviation), "spread"
    )
    is_eligible = (F.col("n_credits") >= min_credits) & (mad > 0)
    return by_deviation.rows.filter(
        is_eligible & (deviation > mad * mad_threshold)
    ).select(
        *credits.columns,
        "typical",
        "spread",
        (deviation.cast("double") / mad.cast("double")).alias("score"),
    )


def _with_median(sequences: Sequences, value: Column, output_col: str) -> Sequences:
    """Add each group's size and lower median of ``value``. Groups must be ordered by ``value``."""
    in_lower_half = F.col("place") * 2 <= F.col("n_credits") + 1
    ranked = sequences.scan(place=running_count(), n_credits=group_count())
    return ranked.scan(
        **{output_col: group_aggregate(F.max, F.when(in_lower_half, value))}
    )
