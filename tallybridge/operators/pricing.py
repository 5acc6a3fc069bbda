"""Tariff lookups, tariff checks and bank cost comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallybridge.functions.accounts import is_credit, is_debit
from tallybridge.functions.amounts import total
from tallybridge.functions.nulls import all_not_null
from tallybridge.plans.joins import broadcast_if_small
from tallybridge.schemas import CENTS, TOTAL

TARIFF_KEY = ("provider_name", "currency")


def with_tariff(
    df: DataFrame, tariffs: DataFrame, *price_cols: str, how: str = "left"
) -> DataFrame:
    """Join the given tariff price columns on provider and currency."""
    rates = tariffs.select(
        F.col("bank").alias("provider_name"), "currency", *price_cols
    )
    return df.join(broadcast_if_small(rates), list(TARIFF_KEY), how).select(
        *df.columns, *price_cols
    )


def with_company_tariff(
    df: DataFrame, tariffs: DataFrame, company: str, *price_cols: str, how: str = "left"
) -> DataFrame:
    """Join the given price columns from the company's client-facing tariff on currency."""
    rates = tariffs.filter(F.col("bank") == company).select("currency", *price_cols)
    return df.join(broadcast_if_small(rates), "currency", how).select(
        *df.columns, *price_cols
    )


def find_missing_tariffs(
    postings: DataFrame, entries: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Find provider/currency pairs in the bank or register data that have no tariff."""

    def select_usage(df: DataFrame, side: str, amount_col: str) -> DataFrame:
        return df.filter(all_not_null(TARIFF_KEY)).select(
            F.lit(side).alias("side"),
            *TARIFF_KEY,
            F.col(amount_col).alias("money"),
            "datetime",
        )

    usage = (
        select_usage(postings, "bank", "credit")
        .unionByName(select_usage(entries, "register", "amount"))
        .groupBy("side", *TARIFF_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            total("money").alias("volume"),
            F.min("datetime").alias("first_at"),
            F.max("datetime").alias("last_at"),
        )
    )
    return with_tariff(usage, tariffs, how="left_anti")


def find_deposits_below_minimum(postings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Find client accounts with credits below the minimum deposit agreed with the bank."""
    is_breach = F.col("credit") < F.col("min_deposit")
    return (
        with_tariff(postings.filter(is_credit()), tariffs, "min_deposit", how="inner")
        .groupBy("client_name", *TARIFF_KEY)
        .agg(
            F.count("*").alias("n_credits"),
            F.count_if(is_breach).alias("n_breaches"),
            total(F.col("min_deposit") - F.col("credit"), is_breach).alias("shortfall"),
            F.max(F.when(is_breach, F.col("datetime"))).alias("last_breach_at"),
        )
        .filter(F.col("n_breaches") > 0)
    )


def find_cheapest_banks(
    postings: DataFrame, tariffs: DataFrame, company: str
) -> DataFrame:
    """Find the cheapest bank per client and currency, based on actual transaction volumes."""
    volumes = (
        postings.filter(all_not_null(["client_name", "currency"]))
        .groupBy("client_name", "currency")
        .agg(
            total("credit", is_credit()).alias("inflow"),
            total("debit", is_debit()).alias("outflow"),
            total("commission").alias("fees_paid"),
        )
    )
    # At precision 38 Spark would round each product to six decimal places; at 27 they stay exact.
    inflow, outflow = (
        F.col(name).cast(DecimalType(27, 6)) for name in ("inflow", "outflow")
    )
    cost = (inflow * F.col("payin_price") + outflow * F.col("payout_price")).cast(CENTS)
    bank_tariffs = broadcast_if_small(tariffs.filter(F.col("bank") != company))
    return (
        volumes.join(bank_tariffs, "currency")
        .groupBy(*volumes.columns)
        .agg(F.min(F.struct(cost.alias("cost"), "bank")).alias("best"))
        .select(
            *volumes.columns,
            F.col("best.bank").alias("best_bank"),
            F.col("best.cost").alias("best_cost"),
            (F.col("fees_paid") - F.col("best.cost")).cast(TOTAL).alias("saving"),
        )
    )
