"""Build and read tariffs: agreed prices per provider and currency, including the company's own."""

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallybridge.schemas import TABLES


class TariffTerms(NamedTuple):
    """A provider's pricing in one currency. Payout and payin prices are fractions of the amount."""

    currency: str
    price_per_month: Decimal | float | str
    min_deposit: Decimal | float | str
    payout_price: Decimal | float | str
    payin_price: Decimal | float | str = 0


def build_provider_tariff(
    spark: SparkSession, bank: str, terms: Iterable[TariffTerms]
) -> DataFrame:
    """Build the tariff DataFrame for one provider."""
    rows = [
        (bank, currency, *[Decimal(str(price)) for price in prices])
        for currency, *prices in terms
    ]
    return spark.createDataFrame(rows, TABLES["tariffs"])


def union_tariffs(*tariffs: DataFrame) -> DataFrame:
    """Union several providers' tariffs by column name."""
    return reduce(lambda left, right: left.unionByName(right), tariffs)


def read_tariffs(spark: SparkSession, path: str) -> DataFrame:
    """Read tariffs from Parquet or, if the path ends in ``.csv``, from CSV with a header."""
    reader = spark.read.schema(TABLES["tariffs"])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)
