"""Balances over time and FIFO allocation of deposits to payouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import (
    is_income,
    is_outcome,
    is_company_provider,
    register_totals,
)
from tallybridge.functions.amounts import total
from tallybridge.functions.nulls import all_not_null, zero_if_null
from tallybridge.functions.times import day_of, month_of, year_month
from tallybridge.operators.sweeps import ACCOUNT_KEY
from tallybridge.plans.calendar import fill_missing_periods
from tallybridge.plans.sequences import (
    next_non_null,
    previous_non_null,
    running_count,
    running_sum,
    build_sequences,
)
from tallybridge.schemas import MONEY, TOTAL

REGISTER_ACCOUNT = ("account_name", "currency")


def running_balances(postings: DataFrame) -> DataFrame:
    """Return the net movement and running account balance for each dated posting."""
    movement = (
        zero_if_null("credit") - zero_if_null("debit") - zero_if_null("commission")
    )
    movements = postings.filter(all_not_null([*ACCOUNT_KEY, "datetime"])).withColumn(
        "movement", movement
    )
    by_account = build_sequences(movements, ACCOUNT_KEY, ["datetime", "posting_id"])
    return by_account.scan(balance=running_sum(F.col("movement"))).rows.select(
        "posting_id", F.col("movement").cast(TOTAL), F.col("balance").cast(TOTAL)
    )


def cash_positions(postings: DataFrame) -> DataFrame:
    """Return the closing balance and its rolling 30-day low per bank, currency and calendar day."""
    group_keys = ("provider_name", "currency")
    daily_totals = (
        postings.filter(all_not_null([*group_keys, "datetime"]))
        .groupBy(*group_keys, day_of("datetime").alias("booking_date"))
        .agg(
            total("credit").alias("inflow"),
            total("debit").alias("outflow"),
            total("commission").alias("fees"),
        )
    )
    daily_window = Window.partitionBy(*group_keys).orderBy("booking_date")
    net_flow = F.col("inflow") - F.col("outflow") - F.col("fees")
    return (
        fill_missing_periods(daily_totals, group_keys, "booking_date", "day")
        .withColumn("closing_balance", F.sum(net_flow).over(daily_window))
        .withColumn(
            "lowest_30_days",
            F.min("closing_balance").over(daily_window.rowsBetween(-29, 0)),
        )
    )


def account_statements(entries: DataFrame, company: str) -> DataFrame:
    """Return monthly movements and balances per client account, from its first month to its last."""
    monthly_totals = (
        _account_movements(entries)
        .groupBy(*REGISTER_ACCOUNT, month_of("datetime").alias("month"))
        .agg(
            *register_totals(company),
            total("amount", is_outcome() & is_company_provider(company)).alias(
                "account_fees"
            ),
        )
    )
    net_change = (
        F.col("deposits")
        - F.col("payouts")
        - F.col("commissions")
        - F.col("account_fees")
    )
    cumulative_window = Window.partitionBy(*REGISTER_ACCOUNT).orderBy("month")
    return (
        fill_missing_periods(monthly_totals, REGISTER_ACCOUNT, "month", "month")
        .withColumn("closing_balance", F.sum(net_change).over(cumulative_window))
        .select(
            *REGISTER_ACCOUNT,
            year_month("month").alias("year_month"),
            (F.col("closing_balance") - net_change)
            .cast(TOTAL)
            .alias("opening_balance"),
            "deposits",
            "payouts",
            "commissions",
            "account_fees",
            "closing_balance",
        )
    )


def overdrafts(entries: DataFrame) -> DataFrame:
    """Return the periods in which a client account had a negative balance.

    An ongoing overdraft has a null ``ended_at``.
    """
    amount = zero_if_null("amount")
    balance = F.col("balance")
    net_change = F.when(is_income(), amount).otherwise(
        -amount - zero_if_null("commission")
    )
    is_overdrawn = balance < 0
    was_overdrawn = balance - net_change < 0
    return (
        build_sequences(
            _account_movements(entries), REGISTER_ACCOUNT, ["datetime", "entry_id"]
        )
        .scan(balance=running_sum(net_change))
        .scan(spell_no=running_count(is_overdrawn & ~was_overdrawn))
        .rows.filter(is_overdrawn | was_overdrawn)
        .groupBy(*REGISTER_ACCOUNT, "spell_no")
        .agg(
            F.min("datetime").alias("started_at"),
            F.max(F.when(~is_overdrawn, F.col("datetime"))).alias("ended_at"),
            F.min(balance).cast(TOTAL).alias("lowest_balance"),
        )
    )


def fifo_funding(entries: DataFrame) -> DataFrame:
    """Allocate deposits to outcome entries in FIFO order.

    Separate running totals map an account's deposits and outcomes to intervals starting from 0.
    Each segment between adjacent endpoints belongs to exactly one deposit and one outcome: the
    next of each to end. Any amount in excess of all deposits has a null ``income_entry_id`` and
    is flagged as an advance.
    """
    amount = F.col("amount")
    movements = _account_movements(entries).filter(amount > 0)
    running_totals = build_sequences(
        movements, REGISTER_ACCOUNT, ["datetime", "entry_id"]
    ).scan(
        paid_in=running_sum(F.when(is_income(), amount)),
        paid_out=running_sum(F.when(is_outcome(), amount)),
    )
    segment_end = F.when(is_income(), F.col("paid_in")).otherwise(F.col("paid_out"))
    entry = F.struct("entry_id", "datetime")
    segments = running_totals.reorder(segment_end, "operation_type").scan(
        starts_at=previous_non_null(segment_end),
        next_deposit=next_non_null(F.when(is_income(), entry)),
        next_outcome=next_non_null(F.when(is_outcome(), entry)),
    )
    deposit = F.when(is_income(), entry).otherwise(F.col("next_deposit"))
    outcome = F.when(is_outcome(), entry).otherwise(F.col("next_outcome"))
    return segments.rows.select(
        outcome["entry_id"].alias("outcome_entry_id"),
        deposit["entry_id"].alias("income_entry_id"),
        (segment_end - zero_if_null("starts_at")).cast(MONEY).alias("amount"),
        F.coalesce(deposit["datetime"] > outcome["datetime"], F.lit(True)).alias(
            "is_advance"
        ),
    ).filter(F.col("outcome_entry_id").isNotNull() & (amount > 0))


def _account_movements(entries: DataFrame) -> DataFrame:
    is_complete = all_not_null([*REGISTER_ACCOUNT, "datetime"])
    return entries.filter((is_income() | is_outcome()) & is_complete)
