"""Column expressions for parsing, aggregating and comparing monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallybridge.functions.nulls import zero_if_null
from tallybridge.schemas import MONEY, TOTAL

# Maximum error from rounding a fee to whole cents.
HALF_CENT = Decimal("0.005")

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *{_MANTISSA} *\z"
_COMMON_AMOUNT = r"\A[0-9]{1,13}(?:\.[0-9]{1,6})?\z"
_ANY_NUMBER = rf"\A *{_MANTISSA}(?:[eE][+-]?[0-9]++)? *\z"


def is_number(text: Column) -> Column:
    """Check whether text is a decimal number, allowing a sign, exponent and surrounding spaces."""
    return text.rlike(_ANY_NUMBER)


def parse_money(text: Column, kind: DecimalType = MONEY) -> Column:
    """Parse text as a decimal, rounding half up; null on invalid input or overflow."""
    # Casting 1e-999999999 to decimal would expand all its digits, so check it as a double first.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(kind)).when(
        is_number(text),
        F.when(is_near_zero, F.lit(0).cast(kind)).otherwise(text.try_cast(kind)),
    )


def is_money(text: Column) -> Column:
    """Check whether text is a decimal with magnitude below 1e14. Common formats skip parsing."""
    is_parseable = parse_money(text, DecimalType(38, 24)).isNotNull()
    return F.when(text.rlike(_COMMON_AMOUNT), True).otherwise(is_parseable)


def normalize_decimal_separator(text: Column) -> Column:
    """Replace decimal commas with decimal points."""
    return F.replace(text, F.lit(","), F.lit("."))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``condition``; 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return zero_if_null(
        F.sum(value if condition is None else F.when(condition, value))
    ).cast(TOTAL)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Round ``dividend / divisor`` to the nearest integer, with ties away from zero.

    Integer division keeps this exact, whereas a decimal quotient would be rounded twice. The
    divisor must be positive.
    """
    magnitude = F.call_function("div", F.abs(dividend) * 2 + divisor, divisor * 2)
    return F.when(dividend < 0, -magnitude).otherwise(magnitude)


def observed_rate(fee: Column, amount: Column) -> Column:
    """Return the effective fee rate, ``fee / amount``, as a double."""
    return F.try_divide(fee.cast("double"), amount.cast("double"))


def classify_fee_difference(fee_diff: Column, tolerance: Decimal = HALF_CENT) -> Column:
    """Classify the charged minus the agreed fee as 'over' or 'under'; null within tolerance."""
    return F.when(fee_diff > F.lit(tolerance), "over").when(
        fee_diff < F.lit(-tolerance), "under"
    )
