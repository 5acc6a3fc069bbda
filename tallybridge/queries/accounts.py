"""Queries for account balances, statements and client profitability."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators import balances, clients, payouts
from tallybridge.queries.defaults import COMPANY
from tallybridge.sources.tables import read_postings_and_entries, read_table


def running_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance after each posting, per client, bank and currency."""
    return balances.running_balances(read_table(spark, data_dir, "bank_postings"))


def daily_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing balance per bank and currency for every calendar day."""
    return balances.cash_positions(read_table(spark, data_dir, "bank_postings"))


def client_monthly_statements(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Produce each account's monthly statement, with opening and closing balances."""
    return balances.account_statements(
        read_table(spark, data_dir, "register_entries"), company
    )


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's overdraft periods, with their start, end and lowest balance."""
    return balances.overdrafts(read_table(spark, data_dir, "register_entries"))


def fifo_payout_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate deposits to payouts and account fees in FIFO order."""
    return balances.fifo_funding(read_table(spark, data_dir, "register_entries"))


def client_profitability(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Compare the revenue from each client with the bank fees incurred for that client."""
    return clients.compute_profitability(
        *read_postings_and_entries(spark, data_dir), company
    )


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the ten largest depositors of each month and currency."""
    return clients.largest_depositors(read_table(spark, data_dir, "register_entries"))


def suspected_double_payouts(
    spark: SparkSession, data_dir: str, company: str = COMPANY
) -> DataFrame:
    """Flag payouts duplicated on the same account under a different ID within three days."""
    return payouts.find_duplicate_payouts(
        read_table(spark, data_dir, "payout_orders"), company
    )
