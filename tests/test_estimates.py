"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallybridge.operators import estimates
from tallybridge.queries import screening
from tallybridge.queries.shared_sql import BOOKS_CTES
from tallybridge.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_sql,
    posting,
    read_table_rows,
)


def read_non_null_postings(data_dir, *columns):
    rows = read_table_rows(data_dir, "bank_postings")
    return [row for row in rows if all(row[column] is not None for column in columns)]


def assert_quantiles(row, credits):
    credits = sorted(credits)
    assert (row.n_credits, row.largest) == (len(credits), credits[-1])
    rank_tolerance = 0.001 * len(credits) + 1
    for name, quantile in estimates.QUANTILES.items():
        min_rank = bisect_left(credits, row[name]) + 1
        max_rank = bisect_right(credits, row[name])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(credits)
            <= max_rank + rank_tolerance
        )


def test_active_clients(spark, data_dir):
    clients = defaultdict(list)
    for row in read_non_null_postings(
        data_dir, "credit", "client_name", "provider_name", "datetime"
    ):
        if row["credit"] > 0:
            clients[row["provider_name"], f"{row['datetime']:%Y-%m}"].append(
                row["client_name"]
            )
    rows = screening.approx_active_clients(spark, data_dir).collect()
    assert {row[:2]: row.n_credits for row in rows} == {
        key: len(clients[key]) for key in clients
    }
    for row in rows:
        month_keys = [
            key for key in clients if key[0] == row.provider_name and key <= row[:2]
        ]
        clients_to_date = {client for key in month_keys for client in clients[key]}
        assert row.n_clients == pytest.approx(
            len(set(clients[row[:2]])), rel=0.05, abs=2
        )
        assert row.n_clients_to_date == pytest.approx(
            len(clients_to_date), rel=0.05, abs=2
        )


def test_high_cardinality_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def estimate_client_counts(n_rows, n_partitions):
        postings = spark.range(n_rows, numPartitions=n_partitions).selectExpr(
            "string(id % 100000) AS client_name",
            "'North Bank' AS provider_name",
            "1 AS credit",
            "timestamp_ntz'2024-01-01' AS datetime",
        )
        return estimates.active_clients(postings).first()[3:]

    assert (
        estimate_client_counts(100_000, 1)
        == estimate_client_counts(300_000, 7)
        == pytest.approx((1e5, 1e5), rel=0.03)
    )


def test_deposit_quantiles(spark, data_dir):
    credits = defaultdict(list)
    for row in read_non_null_postings(data_dir, "credit", "provider_name", "currency"):
        if row["credit"] > 0:
            credits[row["provider_name"], row["currency"]].append(row["credit"])
    rows = screening.approx_deposit_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(credits)
    for row in rows:
        assert_quantiles(row, credits[row[:2]])


def test_quantiles_preserve_decimal_precision_for_large_credits(spark):
    rows = [posting(i, credit=f"9876543210{i:04}.123457") for i in range(3_000)]
    actual = estimates.deposit_quantiles(
        create_df(spark, "bank_postings", rows)
    ).first()
    assert_quantiles(actual, [row["credit"] for row in rows])


def test_heavy_hitter_clients(spark, data_dir):
    rows = read_non_null_postings(data_dir, "provider_name", "client_name")
    bank_counts = Counter(row["provider_name"] for row in rows)
    client_counts = Counter((row["provider_name"], row["client_name"]) for row in rows)
    actual = {
        row[:2]: row
        for row in screening.approx_heavy_clients(spark, data_dir).collect()
    }
    assert set(actual) >= {
        key for key in client_counts if client_counts[key] >= 0.01 * bank_counts[key[0]]
    }
    for key, row in actual.items():
        assert row.n_bank_postings == bank_counts[key[0]]
        assert client_counts[key] >= 0.008 * row.n_bank_postings
        assert abs(row.n_postings - client_counts[key]) <= 0.002 * row.n_bank_postings


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    postings = spark.range(500_000).selectExpr(
        "'North Bank' AS provider_name",
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END"
        " AS client_name",
    )
    (row,) = estimates.heavy_hitter_clients(postings).collect()
    assert (row.client_name, row.n_postings) == ("heavy", pytest.approx(5_000, abs=250))


def test_missing_credit_screen_matches_exact_result(spark, data_dir, any_slicing):
    sql = f"WITH {BOOKS_CTES} SELECT posting_id, provider_name, currency, credit FROM open_credits"
    actual = screening.approx_missing_credit_screen(spark, data_dir)
    assert_same_rows(actual, run_duckdb_sql(data_dir, sql))


def test_monetary_unit_sample_reaches_sample_size_for_each_currency(spark, data_dir):
    hits = (
        screening.monetary_unit_sample(spark, data_dir)
        .groupBy("currency")
        .sum("n_hits")
    )
    credits = read_table(spark, data_dir, "bank_postings").filter("credit > 0")
    assert_same_rows(hits, credits.selectExpr("currency", "100").dropna().distinct())
