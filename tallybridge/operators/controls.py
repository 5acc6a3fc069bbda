"""Control totals and backlog reports for reconciling bank statements with the register.

All windows run over daily aggregates, so partition size is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_credit, is_income
from tallybridge.functions.amounts import total
from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import day_of, year_month
from tallybridge.operators.matching import (
    MATCH_KEY,
    credits_with_matches,
    credits_with_match_key,
    entries_with_match_key,
    aggregate_by_match_key,
    union_credits_and_entries,
    find_unmatched_credits,
    with_provider_labels,
)
from tallybridge.plans.joins import lookup_join
from tallybridge.schemas import TOTAL


def check_coverage(
    postings: DataFrame,
    entries: DataFrame,
    by: Sequence[str] = ("year_month", "provider_name", "currency"),
) -> DataFrame:
    """Check per group whether every credit matches a register entry with a transaction id.

    Pass ``by=()`` for a single overall result.
    """
    entries_with_id = with_provider_labels(entries).filter(
        F.col("transaction_id").isNotNull()
    )
    is_matched = F.col("n_matches").isNotNull()
    return (
        credits_with_matches(postings, entries_with_id, F.count("*").alias("n_matches"))
        .withColumn("year_month", year_month("datetime"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_credits"),
            F.count_if(is_matched).alias("n_present"),
            total("credit", ~is_matched).alias("missing_credit"),
        )
        .withColumn("all_present", F.col("n_credits") == F.col("n_present"))
    )


def credit_aging(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Bucket unmatched credits by bank, currency and age in days as of the latest posting date."""
    as_of_date = postings.agg(F.max(day_of("datetime"))).scalar()
    age = F.col("age")
    bucket = (
        F.when(age.isNull(), "undated")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("over 90")
    )
    return (
        find_unmatched_credits(postings, entries)
        .withColumn("age", F.datediff(as_of_date, day_of("datetime")))
        .groupBy("provider_name", "currency", bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("n_credits"),
            total("credit").alias("open_credit"),
            F.min("datetime").alias("oldest_at"),
        )
    )


def control_totals(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare daily counts and totals of credits and income entries, per bank and currency."""

    def to_common_schema(df: DataFrame, from_bank: bool, amount_col: str) -> DataFrame:
        return df.select(
            day_of("datetime").alias("booking_date"),
            "provider_name",
            "currency",
            F.lit(from_bank).alias("from_bank"),
            F.col(amount_col).alias("money"),
        )

    from_bank = F.col("from_bank")
    counts_match = F.col("n_credits") == F.col("n_entries")
    return (
        to_common_schema(postings.filter(is_credit()), True, "credit")
        .unionByName(to_common_schema(entries.filter(is_income()), False, "amount"))
        .groupBy("booking_date", "provider_name", "currency")
        .agg(
            F.count_if(from_bank).alias("n_credits"),
            total("money", from_bank).alias("bank_total"),
            F.count_if(~from_bank).alias("n_entries"),
            total("money", ~from_bank).alias("register_total"),
        )
        .withColumn(
            "difference", (F.col("bank_total") - F.col("register_total")).cast(TOTAL)
        )
        .withColumn("is_balanced", (F.col("difference") == 0) & counts_match)
    )


def bridge(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the bank reconciliation statement per month, bank and currency.

    ``bank_total - bank_only + register_only = register_total``, where the two adjustments are
    the amounts left unmatched after pairing credits and income entries one to one.
    """
    items = union_credits_and_entries(
        credits_with_match_key(postings),
        entries_with_match_key(entries).filter(is_income()),
    )
    amount = F.col("amount")
    n_credits = F.col("n_credits")
    n_entries = F.col("n_entries")
    n_pairs = F.when(all_not_null(MATCH_KEY), F.least(n_credits, n_entries)).otherwise(
        0
    )
    return (
        items.groupBy(*MATCH_KEY)
        .agg(
            F.count_if("is_credit").alias("n_credits"),
            F.count_if(~F.col("is_credit")).alias("n_entries"),
        )
        .groupBy(
            year_month("datetime").alias("year_month"), "provider_name", "currency"
        )
        .agg(
            total(amount * n_credits).alias("bank_total"),
            total(amount * (n_credits - n_pairs)).alias("bank_only"),
            total(amount * (n_entries - n_pairs)).alias("register_only"),
            total(amount * n_entries).alias("register_total"),
        )
    )


def daily_backlog(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Report credits opened, cleared and still open, per currency and load date.

    A credit opens when it is loaded, and clears once a matching entry has been loaded too.
    """
    credits = credits_with_matches(
        postings.filter(F.col("currency").isNotNull()),
        entries,
        F.min("loaded_at").alias("booked_at"),
    )
    cleared_at = F.when(
        F.col("booked_at").isNotNull(), F.greatest("loaded_at", "booked_at")
    )

    def build_event(event_time: Column | str, change: int) -> Column:
        return F.struct(
            day_of(event_time).alias("load_date"), F.lit(change).alias("change")
        )

    change = F.col("change")
    events = F.array(build_event("loaded_at", 1), build_event(cleared_at, -1))
    cumulative_window = Window.partitionBy("currency").orderBy("load_date")
    return (
        credits.select("currency", "credit", F.inline(events))
        .filter(F.col("load_date").isNotNull())
        .groupBy("currency", "load_date")
        .agg(
            F.count_if(change > 0).alias("n_opened"),
            F.count_if(change < 0).alias("n_cleared"),
            total(F.col("credit") * change).alias("net_credit"),
        )
        .withColumn(
            "n_open",
            F.sum(F.col("n_opened") - F.col("n_cleared")).over(cumulative_window),
        )
        .withColumn("open_credit", F.sum("net_credit").over(cumulative_window))
        .drop("net_credit")
    )


def find_join_fanout(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Find transaction ids with multiple matches and the income that reports overcount for them."""
    credit_counts = aggregate_by_match_key(
        credits_with_match_key(postings), F.count("*").alias("n_credits")
    )
    entries_with_id = entries_with_match_key(entries).filter(
        F.col("transaction_id").isNotNull()
    )
    return (
        lookup_join(entries_with_id, credit_counts, MATCH_KEY, row_id="entry_id")
        .groupBy("transaction_id", *MATCH_KEY, "n_credits")
        .agg(
            F.count("*").alias("n_entries"),
            total("amount", is_income()).alias("income"),
        )
        .groupBy("transaction_id")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.sum("n_credits").alias("n_credits"),
            F.sum(F.col("n_entries") * F.col("n_credits")).alias("n_pairs"),
            F.sum("income").alias("income"),
        )
        .filter(F.col("n_pairs") >= 2)
        .withColumn(
            "excess_income", ((F.col("n_pairs") - 1) * F.col("income")).cast(TOTAL)
        )
        .drop("income")
    )


def statement_gaps(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Find date gaps in each bank's postings and count the register deposits within each gap."""

    def select_provider_days(df: DataFrame, from_bank: bool) -> DataFrame:
        return df.filter(all_not_null(["provider_name", "datetime"])).select(
            "provider_name",
            day_of("datetime").alias("day"),
            F.lit(from_bank).alias("from_bank"),
        )

    daily_window = Window.partitionBy("provider_name").orderBy("day")
    n_uncovered_entries = F.when(F.col("is_covered"), 0).otherwise(F.col("n_rows"))
    return (
        select_provider_days(postings, True)
        .unionByName(select_provider_days(entries.filter(is_income()), False))
        .groupBy("provider_name", "day")
        .agg(F.max("from_bank").alias("is_covered"), F.count("*").alias("n_rows"))
        .withColumn("n_missed", F.sum(n_uncovered_entries).over(daily_window))
        .filter("is_covered")
        .select(
            "provider_name",
            F.date_add(F.lag("day").over(daily_window), 1).alias("gap_start"),
            F.date_sub("day", 1).alias("gap_end"),
            (F.datediff("day", F.lag("day").over(daily_window)) - 1).alias("n_days"),
            (F.col("n_missed") - F.lag("n_missed").over(daily_window)).alias(
                "n_register_entries"
            ),
        )
        .filter(F.col("n_days") > 0)
    )
