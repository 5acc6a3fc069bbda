"""Helpers for building small test tables and comparing results."""

import io
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallybridge.schemas import TABLES
from tallybridge.sources.tables import table_path

START_TIME = datetime(2024, 1, 15, 12)
SECONDS_PER_DAY = 86_400


@contextmanager
def setting(spark, key, value):
    """Temporarily set a Spark config. On exit it resets to its default, not its previous value."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def money(value):
    return None if value is None else Decimal(str(value))


def at(time):
    """Convert an ISO string or an offset in seconds from ``START_TIME`` to a datetime."""
    if isinstance(time, str):
        return datetime.fromisoformat(time)
    return (
        START_TIME + timedelta(seconds=time) if isinstance(time, int | float) else time
    )


def posting(posting_id, time=0, credit=0, debit=0, commission=0, **others):
    return {
        "posting_id": posting_id,
        "account_name": "Main_USD",
        "datetime": at(time),
        "transaction_id": f"s{posting_id}",
        "provider_name": "North Bank",
        "client_name": "Acme",
        "currency": "USD",
        "credit": money(credit),
        "debit": money(debit),
        "commission": money(commission),
        "description": "deposit",
        "loaded_at": START_TIME,
        **others,
    }


def entry(entry_id, time=0, amount=0, commission=0, **others):
    return {
        "entry_id": entry_id,
        "account_name": "Acme_USD",
        "datetime": at(time),
        "transaction_id": f"r{entry_id}",
        "provider_id": "1",
        "provider_name": "North Bank",
        "operation_type": "income",
        "currency": "USD",
        "amount": money(amount),
        "commission": money(commission),
        "commentary": "booked",
        "loaded_at": START_TIME,
        **others,
    }


def create_zip(members):
    """Return the bytes of a ZIP archive built from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLES[table_name]
    )


def create_postings_and_entries(spark, postings, entries):
    return create_df(spark, "bank_postings", postings), create_df(
        spark, "register_entries", entries
    )


def write_tables(data_dir, **tables):
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(data_dir, table_name),
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_duckdb_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(rows):
    """Convert a DataFrame, Arrow table or iterable of rows to sorted tuples, nulls first."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    rows = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert multiset equality, with a float tolerance because summation order can vary."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def list_files_by_partition(table_dir):
    """Return a table's Parquet file names, keyed by partition directory."""
    return {
        partition.name: {path.name for path in partition.glob("*.parquet")}
        for partition in table_dir.glob("*=*")
    }
