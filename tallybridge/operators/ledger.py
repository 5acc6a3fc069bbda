"""Classify and aggregate register entries into income and expense.

Bank fees are joined to the register on transaction id. An entry is counted once for every match
involving an entry with the same id, each time with that credit's fee, or once without a fee if
there is no such match. ``controls.find_join_fanout`` shows where this counts income more than once.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import (
    account_holder,
    is_income,
    is_outcome,
    is_company_provider,
    is_payout,
    parent_client,
)
from tallybridge.functions.amounts import total
from tallybridge.functions.nulls import all_not_null, zero_if_null
from tallybridge.functions.times import year_month
from tallybridge.operators.matching import (
    MATCH_KEY,
    credits_with_match_key,
    entries_with_match_key,
    aggregate_by_match_key,
    with_provider_labels,
)
from tallybridge.operators.pricing import with_tariff
from tallybridge.operators.reconciliation import ROW_IDS, reconcile
from tallybridge.operators.sweeps import credits_with_fees
from tallybridge.plans.joins import join_many_to_many, lookup_join
from tallybridge.plans.storage import checkpoint_to_storage
from tallybridge.schemas import TOTAL

BASE_KEY = ("year_month", "provider_name", "currency")
INCOME_TYPES = ("income_operations", "income_commissions", "income_service_customers")
OUTCOME_TYPES = ("outcome_operations", "outcome_commissions", "outcome_service_banks")
ALL_TYPES = (*INCOME_TYPES, *OUTCOME_TYPES)
BASE_MEASURES = (*ALL_TYPES, "outcome", "income")


def classify_entries(
    postings: DataFrame,
    entries: DataFrame,
    tariffs: DataFrame,
    company: str,
    banks: Collection[str] | None = None,
) -> DataFrame:
    """Return one row each time an entry is counted, with its client, bank fee and the six measures.

    ``banks`` are the providers that charge a monthly price; by default, all but the company.
    """
    fees = checkpoint_to_storage(
        reconcile(postings, entries)
        .filter("is_present_in_register")
        .select(
            F.col("transaction_id_register").alias("transaction_id"),
            "commission_banks",
            F.xxhash64(*ROW_IDS).alias("match_id"),
        )
    )
    entries_with_fees = join_many_to_many(
        with_provider_labels(entries),
        fees,
        ["transaction_id"],
        left_id="entry_id",
        right_id="match_id",
    )
    measures = {
        **_operation_measures(company),
        **_service_measures(company, banks, F.lit(1)),
    }
    return with_tariff(entries_with_fees, tariffs, "price_per_month").select(
        "entry_id",
        year_month("datetime").alias("year_month"),
        parent_client(account_holder()).alias("client"),
        "provider_name",
        "currency",
        "commission_banks",
        *[
            measures[name].cast(entries.schema["amount"].dataType).alias(name)
            for name in ALL_TYPES
        ],
    )


def monthly_base(
    postings: DataFrame,
    entries: DataFrame,
    tariffs: DataFrame,
    company: str,
    banks: Collection[str] | None = None,
) -> DataFrame:
    """Aggregate the six measures and their two totals by month, provider and currency.

    Equivalent to summing ``classify_entries``, except that a bank's monthly price is counted once.
    Matches are counted rather than materialized, so duplicate rows cause no join fan-out.
    """
    return build_base_from_fees(
        entries, fees_by_transaction(postings, entries), tariffs, company, banks
    )


def fees_by_transaction(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the match count and total bank fees for each matched register transaction id."""
    fees_by_key = aggregate_by_match_key(
        credits_with_match_key(credits_with_fees(postings)),
        F.count("*").alias("n_matches"),
        F.sum("fee").alias("fee"),
    )
    keyed_entries = entries_with_match_key(with_provider_labels(entries)).filter(
        F.col("transaction_id").isNotNull()
    )
    return (
        lookup_join(keyed_entries, fees_by_key, MATCH_KEY, "inner", row_id="entry_id")
        .groupBy("transaction_id")
        .agg(
            F.sum("n_matches").alias("n_matches"),
            F.sum("fee").alias("commission_banks"),
        )
    )


def fees_from_reconciliation(reconciliation: DataFrame) -> DataFrame:
    """Derive the result of ``fees_by_transaction`` from an existing reconciliation."""
    return (
        reconciliation.filter("is_present_in_register")
        .groupBy(F.col("transaction_id_register").alias("transaction_id"))
        .agg(
            F.count("*").alias("n_matches"),
            F.sum("commission_banks").alias("commission_banks"),
        )
    )


def build_base_from_fees(
    entries: DataFrame,
    fees: DataFrame,
    tariffs: DataFrame,
    company: str,
    banks: Collection[str] | None = None,
) -> DataFrame:
    """Compute ``monthly_base`` for the months in ``entries`` from per-transaction fees."""
    valid_entries = with_provider_labels(entries).filter(
        all_not_null(["datetime", "currency"])
    )
    weight = F.coalesce("n_matches", F.lit(1))
    operation_totals = (
        lookup_join(valid_entries, fees, ["transaction_id"], row_id="entry_id")
        .withColumns({name: F.col(name) * weight for name in ("amount", "commission")})
        .withColumn("year_month", year_month("datetime"))
        .groupBy(*BASE_KEY)
        .agg(
            F.sum(weight).alias("n_counted"),
            *[
                total(value).alias(name)
                for name, value in _operation_measures(company).items()
            ],
        )
    )
    totals_with_tariff = with_tariff(operation_totals, tariffs, "price_per_month")
    service_measures = _service_measures(company, banks, F.col("n_counted"))
    return with_totals(totals_with_tariff.withColumns(service_measures)).select(
        *BASE_KEY, *BASE_MEASURES
    )


def with_totals(df: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``income`` to the six measures, and cast all eight to ``TOTAL``."""
    sums = {
        "outcome": sum(map(F.col, OUTCOME_TYPES)),
        "income": sum(map(F.col, INCOME_TYPES)),
    }
    measures = {name: sums.get(name, F.col(name)).cast(TOTAL) for name in BASE_MEASURES}
    return df.withColumns(measures)


def _operation_measures(company: str) -> dict[str, Column]:
    """Classify deposits and payout commissions as income, payouts and deposit fees as expense."""
    return {
        "income_operations": F.when(is_income(), F.col("amount")).otherwise(0),
        "income_commissions": F.when(is_outcome(), F.col("commission")).otherwise(0),
        "outcome_operations": F.when(is_payout(company), F.col("amount")).otherwise(0),
        "outcome_commissions": F.when(is_income(), F.col("commission_banks")).otherwise(
            0
        ),
    }


def _service_measures(
    company: str, banks: Collection[str] | None, n_entries: Column
) -> dict[str, Column]:
    """Build the service income and expense measures.

    The company earns its monthly price per account-fee entry, and pays each bank's price once.
    """
    price = zero_if_null("price_per_month")
    is_bank = (
        ~is_company_provider(company)
        if banks is None
        else F.col("provider_name").isin(list(banks))
    )
    return {
        "income_service_customers": F.when(
            is_company_provider(company), price * n_entries
        ).otherwise(0),
        "outcome_service_banks": F.when(is_bank, price).otherwise(0),
    }
