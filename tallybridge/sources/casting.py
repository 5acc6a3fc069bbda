"""Cast string columns to their declared types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallybridge.functions.amounts import parse_money
from tallybridge.functions.times import parse_datetime
from tallybridge.schemas import MONEY, TIME

_PARSERS = {MONEY: parse_money, TIME: parse_datetime}


def cast_fields(df: DataFrame, fields: Mapping[str, DataType]) -> DataFrame:
    """Parse the money and time columns among ``fields``; malformed values become null."""
    return df.withColumns(
        {
            name: _PARSERS[dtype](F.col(name))
            for name, dtype in fields.items()
            if dtype in _PARSERS
        }
    )
