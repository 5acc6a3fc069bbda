"""Format validation rules for statements and the register, applied to raw strings before casting.

A rule is a boolean column keyed by the name of the field it validates; a null result counts as a
failure. To add or replace a rule, change the dictionary that the ``*_rules`` functions return.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.amounts import is_money, is_number
from tallybridge.functions.nulls import is_true, zero_if_null
from tallybridge.functions.times import parse_datetime
from tallybridge.sources.currencies import ISO_CURRENCIES

Rules = Mapping[str, Column]

OPERATION_TYPES = ("income", "outcome")


def statement_rules(currencies: Collection[str] = ISO_CURRENCIES) -> dict[str, Column]:
    """Return the rules for the ten statement fields.

    The provider name, client name and description may be empty, but not null.
    """
    return {
        **_shared_rules(currencies),
        "provider_name": F.col("provider_name").isNotNull(),
        "client_name": F.col("client_name").isNotNull(),
        "credit": is_money(F.col("credit")),
        "debit": is_money(F.col("debit")),
        "commission": is_money(F.col("commission")),
        "description": F.col("description").isNotNull(),
    }


def register_rules(currencies: Collection[str] = ISO_CURRENCIES) -> dict[str, Column]:
    """Return the register rules. Numeric fields are nullable; the provider name is not checked."""
    return {
        **_shared_rules(currencies),
        "provider_id": F.col("provider_id").isNull() | is_number(F.col("provider_id")),
        "operation_type": F.col("operation_type").isin(*OPERATION_TYPES),
        "amount": F.col("amount").isNull() | is_money(F.col("amount")),
        "commission": F.col("commission").isNull() | is_money(F.col("commission")),
        "commentary": F.col("commentary").isNotNull(),
    }


def _shared_rules(currencies: Collection[str]) -> dict[str, Column]:
    return {
        "account_name": F.col("account_name") != "",
        "datetime": parse_datetime(F.col("datetime")).isNotNull(),
        "transaction_id": F.col("transaction_id") != "",
        "currency": F.col("currency").isin(list(currencies)),
    }


def with_failures(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``failures`` array with the ``field_name`` and ``bad_value`` of each failed rule."""
    empty_array = F.array()

    def check_field(name: str) -> Column:
        failure = F.expr(
            f"array(struct({name!r} AS field_name, `{name}` AS bad_value))"
        )
        return F.when(rules[name], empty_array).otherwise(failure)

    return raw_df.withColumn("failures", F.concat(*map(check_field, rules)))


def explode_failures(validated_df: DataFrame, row_keys: Sequence[str]) -> DataFrame:
    """Return one row per failure found by ``with_failures``, with its record's ``row_keys``."""
    return validated_df.select(*row_keys, F.inline_outer("failures")).dropna(
        subset=["field_name"]
    )


def format_violation(null_placeholder: str) -> Column:
    """Format a row from ``explode_failures`` as an error message.

    The value is not truncated, and null is rendered as ``null_placeholder``.
    """
    value = F.coalesce("bad_value", F.lit(null_placeholder))
    return F.concat(F.lit("Invalid "), "field_name", F.lit(" '"), value, F.lit("'"))


def verdict() -> list[Column]:
    """Return aggregates over validated records: record and failure counts, and ``is_valid``."""
    n_failures = F.array_size("failures")
    return [
        F.count("failures").alias("n_records"),
        F.count_if(n_failures > 0).alias("n_bad_records"),
        zero_if_null(F.sum(n_failures)).alias("n_violations"),
        (zero_if_null(F.sum(n_failures)) == 0).alias("is_valid"),
    ]


def count_failures(
    raw_df: DataFrame, rules: Rules, group_keys: Sequence[str]
) -> DataFrame:
    """Count checked and failed records per group and field. Supports streaming DataFrames."""
    failure_counts = [
        F.count_if(~is_true(rule)).alias(name) for name, rule in rules.items()
    ]
    return (
        raw_df.groupBy(*group_keys)
        .agg(F.count("*").alias("n_checked"), *failure_counts)
        .unpivot([*group_keys, "n_checked"], list(rules), "field_name", "n_failed")
        .select(*group_keys, "field_name", "n_checked", "n_failed")
    )
