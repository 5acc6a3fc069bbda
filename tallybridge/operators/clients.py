"""Client profitability and deposit rankings. Branches roll up to their parent client."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import (
    account_holder,
    is_income,
    is_outcome,
    is_company_provider,
    parent_client,
)
from tallybridge.functions.amounts import total
from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import year_month
from tallybridge.plans.sequences import (
    previous_non_null,
    running_count,
    running_max,
    build_sequences,
)
from tallybridge.plans.storage import checkpoint_to_storage
from tallybridge.schemas import TOTAL


def compute_profitability(
    postings: DataFrame, entries: DataFrame, company: str
) -> DataFrame:
    """Compute each client's margin (revenue minus bank fees), ranked per currency."""
    revenue = entries.select(
        parent_client(account_holder()).alias("client"),
        "currency",
        F.when(is_outcome(), F.col("commission")).alias("payout_commissions"),
        F.when(is_outcome() & is_company_provider(company), F.col("amount")).alias(
            "account_fees"
        ),
    )
    costs = postings.select(
        parent_client("client_name").alias("client"),
        "currency",
        F.col("commission").alias("bank_fees"),
    )
    amount_cols = ("payout_commissions", "account_fees", "bank_fees")
    net_revenue = (
        F.col("payout_commissions") + F.col("account_fees") - F.col("bank_fees")
    )
    margins = checkpoint_to_storage(
        revenue.unionByName(costs, allowMissingColumns=True)
        .filter(all_not_null(["client", "currency"]))
        .groupBy("client", "currency")
        .agg(*[total(name).alias(name) for name in amount_cols])
        .withColumn("margin", net_revenue.cast(TOTAL))
    )
    margin = F.col("margin")
    is_new_rank = ~margin.eqNullSafe(F.col("margin_above"))
    return (
        build_sequences(margins, ["currency"], [0 - margin, "client"])
        .scan(place=running_count(), margin_above=previous_non_null(margin))
        .scan(margin_rank=running_max(F.when(is_new_rank, F.col("place"))))
        .rows.drop("place", "margin_above")
    )


def largest_depositors(entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` depositors per month and currency, with their share of the total."""
    group_keys = ["year_month", "currency"]
    deposits = (
        entries.filter(is_income() & (F.col("amount") > 0))
        .filter(all_not_null(["account_name", "datetime", "currency"]))
        .withColumn("year_month", year_month("datetime"))
        .groupBy(*group_keys, parent_client(account_holder()).alias("client"))
        .agg(total("amount").alias("deposits"))
    )
    # Spark also applies the row number limit before the shuffle, so large months cause no skew.
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("deposits"), "client")
    share = F.col("deposits").cast("double") / F.col("all_deposits").cast("double")
    return (
        deposits.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(
            deposits.groupBy(*group_keys).agg(F.sum("deposits").alias("all_deposits")),
            group_keys,
        )
        .select(
            *group_keys, "place", "client", "deposits", share.alias("deposit_share")
        )
    )
