"""Build a double-entry journal and trial balance from bank statements and the register.

A bank credit is posted to the 'suspense' account and cleared by the register's income entry. The
remaining suspense balance is therefore the unreconciled difference between the two sources.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import (
    is_income,
    is_outcome,
    is_company_provider,
    is_payout,
)
from tallybridge.functions.amounts import total
from tallybridge.functions.nulls import all_not_null
from tallybridge.functions.times import month_of, year_month
from tallybridge.plans.calendar import fill_missing_periods
from tallybridge.plans.storage import checkpoint_to_storage
from tallybridge.schemas import MONEY, TOTAL

BALANCE_KEY = ("currency", "ledger_account", "year_month")


def build_journal(postings: DataFrame, entries: DataFrame, company: str) -> DataFrame:
    """Build a debit and a credit line per non-null, non-zero amount, with its posting or entry id.

    Negative amounts swap debit and credit. Rows with a null timestamp or currency are dropped.
    """
    amount = F.col("amount")
    # Keyed by (debit account, credit account).
    bank_movements = {
        ("bank", "suspense"): F.col("credit"),
        ("pool", "bank"): F.col("debit"),
        ("bank_fees", "bank"): F.col("commission"),
    }
    register_movements = {
        ("suspense", "clients"): F.when(is_income(), amount),
        ("clients", "account_fees"): F.when(
            is_outcome() & is_company_provider(company), amount
        ),
        ("clients", "pool"): F.when(is_payout(company), amount),
        ("clients", "commissions"): F.when(is_outcome(), F.col("commission")),
    }
    return _build_journal_lines(postings, "posting_id", bank_movements).unionByName(
        _build_journal_lines(entries, "entry_id", register_movements),
        allowMissingColumns=True,
    )


def trial_balance(journal_lines: DataFrame) -> DataFrame:
    """Return the monthly trial balance, including months without activity.

    Each account is reported from its first movement through the last month in the journal.
    """
    account_keys = BALANCE_KEY[:2]
    monthly_totals = checkpoint_to_storage(
        journal_lines.groupBy(*account_keys, month_of("datetime").alias("month")).agg(
            total("debit").alias("debits"), total("credit").alias("credits")
        )
    )
    last_month = monthly_totals.agg(F.max("month")).scalar()
    all_months = fill_missing_periods(
        monthly_totals, account_keys, "month", "month", through=last_month
    )
    net_change = F.col("debits") - F.col("credits")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy(*account_keys).orderBy("month")
    )
    return all_months.select(
        *account_keys,
        year_month("month").alias("year_month"),
        (closing_balance - net_change).cast(TOTAL).alias("opening_balance"),
        "debits",
        "credits",
        closing_balance.cast(TOTAL).alias("closing_balance"),
    )


def _build_journal_lines(
    df: DataFrame, id_col: str, movements: dict[tuple[str, str], Column]
) -> DataFrame:
    line_structs = [
        F.struct(F.lit(account).alias("ledger_account"), signed_amount.alias("signed"))
        for (debit_account, credit_account), amount in movements.items()
        for account, signed_amount in (
            (debit_account, amount),
            (credit_account, -amount),
        )
    ]
    signed_amount = F.col("signed")
    return (
        df.filter(all_not_null(["datetime", "currency"]))
        .select(id_col, "datetime", "currency", F.inline(F.array(*line_structs)))
        .filter(signed_amount != 0)
        .withColumn("debit", F.greatest(signed_amount, F.lit(0)).cast(MONEY))
        .withColumn("credit", F.greatest(-signed_amount, F.lit(0)).cast(MONEY))
        .drop("signed")
    )
