"""Management reports. Currencies are never converted or added together."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import register_totals
from tallybridge.functions.nulls import all_not_null, zero_if_null
from tallybridge.functions.times import day_of, month_of, year_month
from tallybridge.operators.ledger import ALL_TYPES
from tallybridge.operators.matching import with_provider_labels
from tallybridge.plans.calendar import fill_missing_periods
from tallybridge.plans.sequences import running_count, build_sequences
from tallybridge.schemas import TOTAL

TURNOVER_KEY = ("year_month", "currency")
BREAKDOWN_KEY = (*TURNOVER_KEY, "type")

STANDARD_TYPES = tuple(name for name in ALL_TYPES if name != "income_service_customers")


def build_turnover_report(monthly_base: DataFrame) -> DataFrame:
    """Aggregate the monthly base into income, expense and net balance per month and currency."""
    return (
        monthly_base.groupBy(*TURNOVER_KEY)
        .agg(F.sum("income").alias("income"), F.sum("outcome").alias("outcome"))
        .withColumn("balance", (F.col("income") - F.col("outcome")).cast(TOTAL))
    )


def compute_overstatement(reported: DataFrame, corrected: DataFrame) -> DataFrame:
    """Add each metric's overstatement (reported minus corrected) to a corrected turnover report."""
    metrics = ("income", "outcome", "balance")
    original = reported.select(*TURNOVER_KEY, F.struct(*metrics).alias("before"))
    excess = [
        (F.col("before")[name] - F.col(name)).alias(f"excess_{name}")
        for name in metrics
    ]
    return corrected.join(original, list(TURNOVER_KEY)).select(
        *corrected.columns, *excess
    )


def build_breakdown(
    monthly_base: DataFrame,
    types: Sequence[str] = STANDARD_TYPES,
    bank_prices: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Return one row per month, currency and income or expense type, including zero amounts.

    By default, client account fees are excluded and only the highest monthly bank fee is shown, so
    the totals do not match ``build_turnover_report``. Use ``build_complete_breakdown`` for totals
    that match.
    """
    totals = [
        (bank_prices if name == "outcome_service_banks" else F.sum)(name).alias(name)
        for name in types
    ]
    by_month = monthly_base.groupBy(*TURNOVER_KEY).agg(*totals)
    return by_month.unpivot(list(TURNOVER_KEY), list(types), "type", "amount")


def build_complete_breakdown(monthly_base: DataFrame) -> DataFrame:
    """Build the breakdown with all six types, summing the monthly fees of all banks."""
    return build_breakdown(monthly_base, ALL_TYPES, bank_prices=F.sum)


def with_line_numbers(report: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``line_no``, a global row number starting at 1, to a stored report."""
    lines = build_sequences(
        report.withColumn("document", F.lit(0)), ["document"], order_by
    )
    return lines.scan(line_no=running_count()).rows.drop("document")


def build_turnover_trend(monthly_turnover: DataFrame) -> DataFrame:
    """Fill in missing months and add period comparisons and running totals per currency."""
    dated = monthly_turnover.withColumn("month", day_of("year_month")).drop(
        "year_month"
    )
    currency_window = Window.partitionBy("currency").orderBy("month")
    ytd_window = Window.partitionBy("currency", F.year("month")).orderBy("month")
    return fill_missing_periods(dated, ["currency"], "month", unit="month").select(
        year_month("month").alias("year_month"),
        "currency",
        "income",
        "outcome",
        "balance",
        (F.col("balance") - F.lag("balance").over(currency_window))
        .cast(TOTAL)
        .alias("balance_change"),
        F.lag("income", 12).over(currency_window).alias("income_year_ago"),
        F.sum("balance").over(ytd_window).alias("balance_ytd"),
        F.sum("balance").over(currency_window).alias("balance_to_date"),
    )


def build_volume_cube(entries: DataFrame, company: str) -> DataFrame:
    """Compute volumes and exact account counts per currency, with month and provider subtotals."""
    dated_entries = (
        with_provider_labels(entries)
        .filter(all_not_null(["datetime", "currency"]))
        .withColumn("year_month", year_month("datetime"))
    )
    # The grouping sets expand each input row into four, so pre-aggregate by month and provider.
    # Count accounts separately from volumes to avoid shuffling the sums once per account.
    volumes = dated_entries.groupBy("currency", "year_month", "provider_name").agg(
        F.count("*").alias("n_entries"), *register_totals(company)
    )
    cells = volumes.unionByName(
        _additive_account_counts(dated_entries), allowMissingColumns=True
    )
    grains = {
        "month_provider": ["currency", "year_month", "provider_name"],
        "month": ["currency", "year_month"],
        "provider": ["currency", "provider_name"],
        "all": ["currency"],
    }
    grain_idx = F.grouping_id().cast("int")
    accounts_by_grain = F.array(*[F.sum(f"{name}_accounts") for name in grains])
    measures = [
        F.sum("n_entries").alias("n_entries"),
        zero_if_null(F.get(accounts_by_grain, grain_idx)).alias("n_accounts"),
        *[F.sum(name).alias(name) for name in ("deposits", "payouts", "commissions")],
    ]
    grain = F.get(F.lit(list(grains)), grain_idx).alias("grain")
    cube = cells.groupingSets(list(grains.values()), *grains["month_provider"]).agg(
        grain, *measures
    )
    return cube.select("currency", "grain", *cube.drop("currency", "grain").columns)


def daily_turnover(entries: DataFrame, company: str) -> DataFrame:
    """Sum deposits, payouts and earned commissions per day and currency. Supports streaming."""
    return (
        entries.filter(all_not_null(["datetime", "currency"]))
        .groupBy(day_of("datetime").alias("booking_date"), "currency")
        .agg(F.count("*").alias("n_entries"), *register_totals(company))
    )


def compute_restatements(entries: DataFrame, company: str) -> DataFrame:
    """Compute each booking month's incremental and cumulative totals as of each load month."""
    as_of_window = Window.partitionBy("booked", "currency").orderBy("loaded")
    return (
        entries.filter(all_not_null(["datetime", "currency"]))
        .withColumns({"booked": month_of("datetime"), "loaded": month_of("loaded_at")})
        .groupBy("booked", "currency", "loaded")
        .agg(F.count("*").alias("n_entries"), *register_totals(company))
        .select(
            year_month("booked").alias("year_month"),
            "currency",
            year_month("loaded").alias("load_month"),
            (_month_index("loaded") - _month_index("booked")).alias("months_late"),
            "n_entries",
            F.col("deposits").alias("added_deposits"),
            F.col("payouts").alias("added_payouts"),
            F.sum("deposits").over(as_of_window).alias("known_deposits"),
            F.sum("payouts").over(as_of_window).alias("known_payouts"),
        )
    )


def _additive_account_counts(dated_entries: DataFrame) -> DataFrame:
    """Return counts per month, provider and currency that sum to each grain's distinct accounts.

    Within a subtotal, an account counts only in the first month and provider where it appears.
    """
    cell_key = ["year_month", "provider_name", "currency"]
    # Deduplicate so that even a high-volume account's window has one row per month and provider.
    active_accounts = (
        dated_entries.filter(all_not_null(["account_name"]))
        .select(*cell_key, "account_name")
        .distinct()
    )
    account_window = Window.partitionBy("account_name", "currency")
    # Both orderings are deterministic, so a retried task counts each account in the same cell.
    month_window = account_window.orderBy("year_month", "provider_name")
    provider_window = account_window.orderBy("provider_name", "year_month")
    lag_cols = {
        "previous_month": F.lag("year_month").over(month_window),
        "previous_provider": F.lag("provider_name").over(provider_window),
    }
    is_new_month = ~F.equal_null("year_month", "previous_month")
    is_new_provider = ~F.equal_null("provider_name", "previous_provider")
    return (
        active_accounts.withColumns(lag_cols)
        .groupBy(*cell_key)
        .agg(
            F.count("*").alias("month_provider_accounts"),
            F.count_if(is_new_month).alias("month_accounts"),
            F.count_if(is_new_provider).alias("provider_accounts"),
            F.count_if(F.col("previous_month").isNull()).alias("all_accounts"),
        )
    )


def _month_index(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
