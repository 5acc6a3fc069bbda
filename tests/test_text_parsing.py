"""Test number, timestamp and CSV parsing. All inputs are synthetic, and many are malformed."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybridge.functions import accounts, amounts, csv_text, times
from tests import by_hand
from tests.made_up import NUMBER_TEXTS, TIME_TEXTS

bulk_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_to_texts(spark, texts, column_fn):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(column_fn(F.col("text"))).toArrow()[0].to_pylist()


def text_batch_strategy(*tokens, max_size):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=max_size).map("".join), min_size=100
    )


def make_csv_splitter(delimiter):
    def parse_record(record):
        return F.when(record == "", F.array()).otherwise(
            csv_text.split_fields(record, delimiter)
        )

    return lambda text: F.transform(
        csv_text.split_records(text, delimiter), parse_record
    )


def test_parse_money_rounds_half_up_and_returns_null_for_invalid_input(spark):
    expected = {
        "1e3": 1000,
        " -5 ": -5,
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0.00000049999999999999999999999999999999999999999": 0,
        "0e50": 0,
        "1e-999999999": 0,
        "99999999999999.999999": Decimal("99999999999999.999999"),
        **dict.fromkeys(
            ["1e14", "1e999999999", "1,5", "nan", "inf", "1_000", "", ".", "٣", None]
        ),
    }
    assert apply_to_texts(spark, list(expected), amounts.parse_money) == list(
        expected.values()
    )


@bulk_settings
@given(texts=text_batch_strategy(*"0159.-+e ", "9999999", "000000", max_size=6))
def test_money_parsing_matches_decimal_module(spark, texts):
    texts = (
        texts + NUMBER_TEXTS + ["99999999999999.9999996", "9" * 13, "9" * 15, "12.5\n"]
    )
    assert apply_to_texts(spark, texts, amounts.parse_money) == list(
        map(by_hand.money, texts)
    )
    assert apply_to_texts(spark, texts, amounts.is_money) == list(
        map(by_hand.is_money, texts)
    )


def test_parse_datetime_rejects_invalid_or_incomplete_timestamps(spark):
    texts = TIME_TEXTS + [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-01-01 00:00:60",
    ]
    texts += [
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        None,
    ]
    parsed = apply_to_texts(spark, texts, times.parse_datetime)
    assert parsed == list(map(by_hand.time, texts))
    assert datetime(2025, 7, 1, 1, 2, 3) in parsed


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = spark.range(1).select(
        times.timestamp_literal("2024-03-31 01:59:59.5").alias("before"),
        times.timestamp_literal("2024-03-31 02:30:00").alias("skipped"),
    )
    assert (
        df.select(
            times.to_epoch_micros("skipped") - times.to_epoch_micros("before")
        ).first()[0]
        == 1_800_500_000
    )


def test_rounded_quotient_rounds_half_away_from_zero(spark):
    def divide_by_three(text):
        return amounts.rounded_quotient(amounts.parse_money(text), F.lit(Decimal(3)))

    assert apply_to_texts(spark, ["4.5", "-4.5", "4.499999", "0"], divide_by_three) == [
        2,
        -2,
        1,
        0,
    ]


def test_extracts_client_names_from_account_names(spark):
    texts = ["Acme_USD", "Acme_north_EUR", "_USD", "abc", "𝔛𝔜_𝔛𝔜𝔛", None]
    holders = apply_to_texts(spark, texts, accounts.account_holder)
    assert holders == ["Acme", "Acme_north", "", "", "𝔛𝔜", None]
    assert apply_to_texts(spark, holders[:3], accounts.parent_client) == [
        "Acme",
        "Acme",
        "",
    ]


def test_guess_delimiter_prefers_semicolon_on_tie(spark):
    texts = ["a,b;c", "a,b,c;d", '"a,b,c";d', ""]
    assert apply_to_texts(spark, texts, csv_text.guess_delimiter) == [
        ";",
        ",",
        ",",
        ";",
    ]


@bulk_settings
@given(
    texts=text_batch_strategy(*'a,;|\t""\\ é\n', "\r\n", max_size=25),
    delimiter=st.sampled_from(",;|\t"),
)
def test_csv_splitting_matches_csv_module(spark, texts, delimiter):
    expected = [by_hand.parse_csv_records(text, delimiter) for text in texts]
    assert apply_to_texts(spark, texts, make_csv_splitter(F.lit(delimiter))) == expected

    def third_record_matches(text):
        expected_record = F.get(csv_text.split_records(text, F.lit(delimiter)), 2)
        return csv_text.record_after(text, F.lit(delimiter), 2) == F.coalesce(
            expected_record, F.lit("")
        )

    assert all(apply_to_texts(spark, texts, third_record_matches))


def test_bare_carriage_return_is_not_a_record_separator(spark):
    (records,) = apply_to_texts(
        spark, ["a\rb,c\r\r\nd\r"], make_csv_splitter(F.lit(","))
    )
    assert records == [["a\rb", "c\r"], ["d\r"]]


def test_large_fields_and_records_do_not_cause_stack_overflow(spark):
    large_field = 'a "quoted"\nline, ' * 100_000
    text = '"' + large_field.replace('"', '""') + '"' + ',"x"' * 50_000 + "\nlast"
    assert apply_to_texts(spark, [text], make_csv_splitter(F.lit(","))) == [
        [[large_field] + ["x"] * 50_000, ["last"]]
    ]
