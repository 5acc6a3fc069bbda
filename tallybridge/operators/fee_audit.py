"""Audit bank fees against the agreed tariffs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_debit
from tallybridge.functions.amounts import (
    HALF_CENT,
    observed_rate,
    classify_fee_difference,
    rounded_quotient,
    total,
)
from tallybridge.functions.nulls import all_not_null, is_true
from tallybridge.functions.times import day_of, year_month
from tallybridge.operators.matching import (
    MATCH_KEY,
    credits_with_match_key,
    entries_with_match_key,
    aggregate_by_match_key,
)
from tallybridge.operators.pricing import TARIFF_KEY, with_tariff
from tallybridge.operators.reconciliation import reconcile_per_credit
from tallybridge.operators.sweeps import fee_source_column, with_sweep_fees
from tallybridge.plans.joins import lookup_join
from tallybridge.schemas import CENTS, STATEMENT_FIELDS, TOTAL

_BASIS_POINTS = 10_000


def charged_rate() -> Column:
    """Return the bank fee as a fraction of the reconciled row's amount."""
    return observed_rate(F.col("commission_banks"), F.col("amount"))


def is_agreed_rate() -> Column:
    """Check whether the charged rate equals the tariff rate in floating point. Never null."""
    return is_true(charged_rate() == F.col("payout_price").cast("double"))


def fee_difference() -> Column:
    """Return the charged fee minus the expected fee; null if the fee, entry or tariff is missing."""
    return F.col("commission_banks") - F.col("amount") * F.col("payout_price")


def is_within_tolerance(tolerance: Decimal = HALF_CENT) -> Column:
    """Check whether the absolute fee difference is at most ``tolerance``. Never null."""
    return is_true(F.abs(fee_difference()) <= F.lit(tolerance))


def audit_rates(reconciliation: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the charged rate, the agreed rate, and whether they are equal in floating point.

    This exact comparison also flags fees that were merely rounded, and even 1.4 on 100 at 1.4%.
    ``audit_amounts`` avoids these false positives.
    """
    return with_tariff(reconciliation, tariffs, "payout_price").select(
        *reconciliation.columns,
        charged_rate().alias("bank_fact_commission"),
        F.col("payout_price").cast("double").alias("dict_commissions"),
        is_agreed_rate().alias("is_correct_commission"),
    )


def audit_amounts(
    reconciliation: DataFrame, tariffs: DataFrame, tolerance: Decimal = HALF_CENT
) -> DataFrame:
    """Add the expected fee, the fee difference, and whether that difference is within tolerance."""
    return with_tariff(reconciliation, tariffs, "payout_price").select(
        *reconciliation.columns,
        (F.col("amount") * F.col("payout_price")).cast(TOTAL).alias("expected_fee"),
        fee_difference().cast(TOTAL).alias("fee_gap"),
        is_within_tolerance(tolerance).alias("is_correct_commission"),
    )


def summarize_rate_discrepancies(
    postings: DataFrame,
    entries: DataFrame,
    tariffs: DataFrame,
    by: Sequence[str] = TARIFF_KEY,
) -> DataFrame:
    """Count the rows that ``audit_rates`` flags and summarize the rate differences.

    All audit rows of a credit have the same difference, so each credit is weighted by its match
    count instead of being expanded to one row per match.
    """
    rate_diff, n_rows = F.col("gap"), F.col("n_rows")
    return (
        with_tariff(reconcile_per_credit(postings, entries), tariffs, "payout_price")
        .withColumn("gap", F.abs(charged_rate() - F.col("payout_price").cast("double")))
        .groupBy(*by)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(rate_diff.isNull(), n_rows).otherwise(0)).alias("n_unchecked"),
            F.sum(F.when(rate_diff == 0, 0).otherwise(n_rows)).alias("n_flagged"),
            F.max(rate_diff).alias("max_rate_gap"),
            (
                F.sum(rate_diff * n_rows) / F.sum(F.when(rate_diff.isNotNull(), n_rows))
            ).alias("mean_rate_gap"),
        )
    )


def find_fee_alerts(postings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Find debits with no tariff, no fee, or a fee over or under the tariff. Supports streaming."""
    expected_fee = F.col("debit") * F.col("payout_price")
    alert = (
        F.when(F.col("payout_price").isNull(), "no_tariff")
        .when(F.col("commission").isNull(), "no_fee")
        .otherwise(classify_fee_difference(F.col("commission") - expected_fee))
    )
    return (
        with_tariff(postings.filter(is_debit()), tariffs, "payout_price")
        .select(
            "posting_id",
            *TARIFF_KEY,
            "debit",
            "commission",
            expected_fee.cast(TOTAL).alias("expected_fee"),
            alert.alias("alert"),
        )
        .filter(F.col("alert").isNotNull())
    )


def summarize_overcharges(postings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Sum each bank's monthly overcharges and undercharges over deduplicated debits."""
    debits = postings.filter(is_debit() & all_not_null(["datetime", "commission"]))
    fee_diff = F.col("commission") - F.col("debit") * F.col("payout_price")
    is_over = classify_fee_difference(fee_diff) == "over"
    is_under = classify_fee_difference(fee_diff) == "under"
    return (
        with_tariff(
            debits.select(*STATEMENT_FIELDS), tariffs, "payout_price", how="inner"
        )
        .distinct()
        .groupBy(year_month("datetime").alias("year_month"), *TARIFF_KEY)
        .agg(
            F.count("*").alias("n_debits"),
            F.count_if(is_over).alias("n_over"),
            F.count_if(is_under).alias("n_under"),
            F.sum(F.when(is_over, fee_diff).otherwise(0))
            .cast(CENTS)
            .alias("overcharged"),
            F.sum(F.when(is_under, -fee_diff).otherwise(0))
            .cast(CENTS)
            .alias("undercharged"),
        )
        .withColumn(
            "net_claim", (F.col("overcharged") - F.col("undercharged")).cast(CENTS)
        )
    )


def summarize_fees_by_match_status(
    postings: DataFrame, entries: DataFrame
) -> DataFrame:
    """Break down monthly bank fees by their match status against the register.

    A fee is *matched* if it belongs to a credit found in the register, *unmatched* if it belongs
    only to other credits, and *stranded* if it belongs to no credit. The reports omit the last two.
    """
    group_cols = ("year_month", *TARIFF_KEY)
    credits = credits_with_match_key(
        with_sweep_fees(postings, also_next=["posting_id", "datetime"])
    )
    credit_fees = lookup_join(
        credits.filter(F.col("fee") != 0),
        aggregate_by_match_key(
            entries_with_match_key(entries), F.count("*").alias("n_matches")
        ),
        MATCH_KEY,
        row_id="posting_id",
        distributed_like=credits_with_match_key(postings),
    )
    # Deduplicate fees: a posting that is both a credit and a sweep can be attributed twice.
    attributed_fees = (
        credit_fees.withColumn("year_month", year_month(fee_source_column("datetime")))
        .groupBy(fee_source_column("posting_id"), *group_cols, "fee")
        .agg((F.count("n_matches") > 0).alias("is_matched"))
        .select(*group_cols, "fee", "is_matched")
    )
    charged_fees = postings.withColumn("year_month", year_month("datetime")).select(
        *group_cols, "commission"
    )
    return (
        charged_fees.unionByName(attributed_fees, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            total("fee", F.col("is_matched")).alias("matched_fees"),
            total("fee", ~F.col("is_matched")).alias("unmatched_fees"),
            (total("commission") - total("fee")).cast(TOTAL).alias("stranded_fees"),
            total("commission").alias("total_fees"),
        )
    )


def find_rate_periods(postings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Find periods in which a bank's most frequent daily rate is constant, and add the agreed rate.

    Rates are in basis points. The window functions run on data aggregated to one row per day.
    """
    rate = rounded_quotient(F.col("commission") * _BASIS_POINTS, F.col("debit"))
    most_frequent_first = F.struct((-F.col("n_debits")).alias("rarity"), "rate_bp")
    daily_window = Window.partitionBy(*TARIFF_KEY).orderBy("day")
    periods = (
        postings.filter(
            is_debit() & all_not_null([*TARIFF_KEY, "commission", "datetime"])
        )
        .groupBy(*TARIFF_KEY, day_of("datetime").alias("day"), rate.alias("rate_bp"))
        .agg(F.count("*").alias("n_debits"))
        .groupBy(*TARIFF_KEY, "day")
        .agg(
            F.min(most_frequent_first)["rate_bp"].alias("rate_bp"),
            F.sum("n_debits").alias("n_debits"),
        )
        .withColumn(
            "is_change",
            ~F.col("rate_bp").eqNullSafe(F.lag("rate_bp").over(daily_window)),
        )
        .withColumn("period_no", F.count_if("is_change").over(daily_window))
        .groupBy(*TARIFF_KEY, "period_no")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.min("rate_bp").alias("rate_bp"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("n_debits").alias("n_debits"),
        )
    )
    return (
        with_tariff(periods, tariffs, "payout_price")
        .withColumn(
            "tariff_bp", F.round(F.col("payout_price") * _BASIS_POINTS).cast("long")
        )
        .drop("period_no", "payout_price")
    )
