"""Validate the fees and commissions that the company charged its clients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_company_provider, is_payout
from tallybridge.functions.amounts import classify_fee_difference, total
from tallybridge.functions.nulls import all_not_null, zero_if_null
from tallybridge.functions.times import year_month
from tallybridge.operators.pricing import with_company_tariff
from tallybridge.schemas import TOTAL


def unbilled_months(
    entries: DataFrame, company: str, by: Sequence[str] = ("currency",)
) -> DataFrame:
    """Return active months in which no client paid an account fee."""
    return (
        entries.filter(all_not_null(["datetime", *by]))
        .groupBy(year_month("datetime").alias("year_month"), *by)
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("account_name").alias("n_accounts"),
            F.max(is_company_provider(company)).alias("is_billed"),
        )
        .filter(~F.col("is_billed"))
        .drop("is_billed")
    )


def account_fee_differences(
    entries: DataFrame, tariffs: DataFrame, company: str
) -> DataFrame:
    """Return account fee discrepancies ('unpaid', 'short', 'over') per account and active month."""
    group_keys = ("account_name", "currency", "year_month")
    payments = (
        entries.filter(all_not_null(["account_name", "datetime"]))
        .withColumn("year_month", year_month("datetime"))
        .groupBy(*group_keys)
        .agg(
            total("amount", is_company_provider(company)).alias("paid"),
            F.count_if(is_company_provider(company)).alias("n_payments"),
        )
    )
    due = F.col("price_per_month")
    paid = F.col("paid")
    status = (
        F.when(F.col("n_payments") == 0, "unpaid")
        .when(paid < due, "short")
        .otherwise("over")
    )
    return (
        with_company_tariff(payments, tariffs, company, "price_per_month", how="inner")
        .filter(paid != due)
        .select(
            *group_keys, due.alias("due"), "paid", "n_payments", status.alias("status")
        )
    )


def faulty_payout_commissions(
    entries: DataFrame, tariffs: DataFrame, company: str
) -> DataFrame:
    """Return payouts charged 'over' or 'under' the tariff, or in a currency with 'no_tariff'."""
    payouts = entries.filter(is_payout(company) & (F.col("amount") > 0))
    charged = zero_if_null("commission")
    expected = F.col("amount") * F.col("payout_price")
    finding = F.when(expected.isNull(), "no_tariff").otherwise(
        classify_fee_difference(charged - expected)
    )
    return (
        with_company_tariff(payouts, tariffs, company, "payout_price")
        .select(
            "entry_id",
            "account_name",
            "currency",
            "amount",
            charged.alias("charged"),
            expected.cast(TOTAL).alias("expected"),
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )
