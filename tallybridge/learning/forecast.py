"""Deposit forecasting."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybridge.functions.accounts import is_credit
from tallybridge.functions.nulls import zero_if_null
from tallybridge.functions.times import day_of
from tallybridge.plans.storage import checkpoint_to_storage

# Separating the trend from weekly seasonality requires at least two observations per weekday.
MIN_HISTORY_DAYS = 14


def forecast_inflows(
    postings: DataFrame, currencies: Collection[str], days: int = 28
) -> DataFrame:
    """Forecast daily credits per currency for the next ``days`` from weekday levels and a trend.

    The least-squares fit has a closed form: centre days and inflows on their weekday's means, and
    the trend is the slope through the centred points. ``rmse`` is the in-sample error.
    """
    by_weekday = Window.partitionBy("currency", "weekday")
    by_currency = Window.partitionBy("currency")
    day_offset = F.col("day") - F.col("mean_day")
    inflow_offset = F.col("inflow") - F.col("level")
    slope = F.sum(day_offset * inflow_offset).over(by_currency) / F.sum(
        day_offset**2
    ).over(by_currency)
    residual = inflow_offset - F.col("slope") * day_offset
    fitted = (
        _build_daily_history(postings, currencies)
        .withColumn("weekday", F.pmod("day", F.lit(7)))
        .repartition("currency")
        .withColumn("mean_day", F.avg("day").over(by_weekday))
        .withColumn("level", F.avg("inflow").over(by_weekday))
        .withColumn("slope", slope)
        .withColumn("rmse", F.sqrt(F.avg(residual**2).over(by_currency)))
    )

    # Project each day of the last week onto future dates with the same weekday.
    same_weekdays = F.sequence(F.col("day") + 7, F.col("day") + days + 7, F.lit(7))
    expected = F.greatest(F.col("level") + F.col("slope") * day_offset, F.lit(0.0))
    return (
        fitted.filter(F.col("day") > F.col("last_day") - 7)
        .withColumn("day", F.explode(same_weekdays))
        .filter(F.col("day") <= F.col("last_day") + days)
        .select(
            "currency",
            F.date_from_unix_date("day").alias("forecast_date"),
            expected.alias("expected_inflow"),
            "rmse",
        )
    )


def _build_daily_history(postings: DataFrame, currencies: Collection[str]) -> DataFrame:
    """Return zero-filled daily inflows per currency over the date range of all ``currencies``."""
    daily_inflows = checkpoint_to_storage(
        postings.filter(is_credit() & F.col("datetime").isNotNull())
        .filter(F.col("currency").isin(list(currencies)))
        .groupBy("currency", F.unix_date(day_of("datetime")).alias("day"))
        .agg(F.sum("credit").cast("double").alias("inflow"))
    )
    date_range = daily_inflows.agg(F.array(F.min("day"), F.max("day"))).scalar()
    first_day = F.col("span")[0]
    last_day = F.col("span")[1]
    calendar = (
        daily_inflows.select("currency")
        .distinct()
        .withColumn("span", date_range)
        .filter(last_day - first_day + 1 >= MIN_HISTORY_DAYS)
        .select(
            "currency",
            last_day.alias("last_day"),
            F.explode(F.sequence(first_day, last_day)).alias("day"),
        )
    )
    history = calendar.join(daily_inflows, ["currency", "day"], "left")
    return history.withColumn("inflow", zero_if_null("inflow"))
