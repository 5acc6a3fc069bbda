"""Fill in the missing days or months of an aggregated time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    unit: str,
    through: Column | None = None,
) -> DataFrame:
    """Add a row of zeros for each ``unit`` ('day' or 'month') missing between a key's rows.

    ``df`` has one row per key and date in ``period_col``; its other columns are measures. The
    number of calendar periods bounds the size of each key's window. If ``through`` is given, every
    key's series is extended to that date.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    start = F.col(period_col)
    gap_end = (
        F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)) - step
    )
    measures = [name for name in df.columns if name not in (*keys, period_col)]
    is_original_row = F.col("_period") == start
    return (
        df.withColumn(
            "_until", F.coalesce(gap_end, start if through is None else through)
        )
        .withColumn("_period", F.explode(F.sequence(start, "_until", step)))
        .select(
            *keys,
            F.col("_period").alias(period_col),
            *[
                F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ],
        )
    )
