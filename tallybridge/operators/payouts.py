"""Detect potential duplicate payouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_payout
from tallybridge.functions.nulls import all_not_null, is_true
from tallybridge.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    micros_to_seconds,
)
from tallybridge.plans.sequences import (
    previous_non_null,
    running_count,
    running_max,
    build_sequences,
)
from tallybridge.plans.storage import staged

_DUPLICATE_PAYOUT_KEY = ("account_name", "currency", "amount")


def get_latest_payouts(orders: DataFrame, company: str) -> DataFrame:
    """Deduplicate to the latest loaded record per account and transaction; keep dated payouts."""
    detail_cols = "operation_type", "provider_name", "currency", "amount", "datetime"
    return (
        orders.filter(
            F.col("account_name").isNotNull() & (F.col("transaction_id") != "")
        )
        .groupBy("transaction_id", "account_name")
        .agg(F.max(F.struct("loaded_at", "payout_id", *detail_cols)).alias("last"))
        .select("transaction_id", "account_name", "last.*")
        .filter(
            is_payout(company)
            & (F.col("amount") > 0)
            & all_not_null(["currency", "datetime"])
        )
        .select("payout_id", "transaction_id", *_DUPLICATE_PAYOUT_KEY, "datetime")
    )


def find_duplicate_payouts(
    orders: DataFrame, company: str, max_hours: int = 72
) -> DataFrame:
    """Find payouts that repeat the same account, currency and amount within ``max_hours``.

    Each row includes the number of earlier payouts in the lookback window, the most recent one and
    the first payout in the chain. To avoid enumerating pairs, each payout emits two events: its
    window start and the payment itself. The count is derived from the difference between the
    running payout counts at those events.
    """
    window_micros = max_hours * 3_600 * MICROS_PER_SECOND
    time = to_epoch_micros("datetime")
    at = F.col("at")
    is_payment = F.col("is_payment")
    event_pair = F.stack(
        F.lit(2), time - window_micros, F.lit(False), time, F.lit(True)
    )
    payouts = staged(get_latest_payouts(orders, company), "payouts")
    events = payouts.select("*", event_pair.alias("at", "is_payment"))

    payment = F.when(is_payment, F.struct(at, "payout_id"))
    gap = at - F.col("previous.at")
    timeline = (
        build_sequences(events, _DUPLICATE_PAYOUT_KEY, [at, is_payment, "payout_id"])
        .scan(n_paid=running_count(is_payment), previous=previous_non_null(payment))
        .scan(first=running_max(F.when(~is_true(gap <= window_micros), payment)))
    )
    n_in_window = F.sum(
        F.when(is_payment, F.col("n_paid") - 1).otherwise(-F.col("n_paid"))
    )
    payout_cols = (
        "payout_id",
        "transaction_id",
        "account_name",
        "currency",
        "datetime",
        "amount",
    )
    return (
        timeline.rows.groupBy(*payout_cols)
        .agg(
            F.max_by("previous.payout_id", is_payment).alias("previous_payout_id"),
            micros_to_seconds(F.max_by(gap, is_payment)).alias("gap_seconds"),
            n_in_window.alias("n_earlier"),
            F.max_by("first.payout_id", is_payment).alias("first_payout_id"),
        )
        .filter(F.col("n_earlier") > 0)
    )
