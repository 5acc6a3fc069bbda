"""Helpers for timezone-naive timestamps. Results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybridge.schemas import TIME

MICROS_PER_SECOND = 1_000_000

_DATETIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)


def parse_datetime(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with optional zero padding; null if invalid."""
    return F.when(text.rlike(_DATETIME), text.try_cast(TIME))


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO date or datetime string."""
    return F.lit(text).cast(TIME)


def day_of(time_col: Column | str) -> Column:
    """Return the calendar date."""
    return (F.col(time_col) if isinstance(time_col, str) else time_col).cast("date")


def month_of(time_col: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(time_col), "month")


def year_month(time_col: Column | str) -> Column:
    """Format the calendar month as ``yyyy-MM``, which sorts chronologically."""
    return F.substring_index(day_of(time_col).cast("string"), "-", 2)


def to_epoch_micros(time_col: str) -> Column:
    """Convert to microseconds since the Unix epoch for exact timestamp arithmetic."""
    elapsed = F.col(time_col) - timestamp_literal("1970-01-01")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to whole seconds, truncating the fraction."""
    return F.call_function("div", microseconds, F.lit(MICROS_PER_SECOND))


def block_start(position: Column, width: int) -> Column:
    """Round ``position`` down to a multiple of ``width``."""
    return position - F.pmod(position, F.lit(width))
