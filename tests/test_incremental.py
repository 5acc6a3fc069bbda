"""Tests for incremental table updates: partition rewrites and recovery from partial failures."""

import random
import shutil
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallybridge.jobs import dashboard_feed, posting_table
from tallybridge.operators.ledger import monthly_base
from tallybridge.plans.storage import write_marker
from tallybridge.queries import history, history_sql, streams, streams_sql
from tallybridge.queries.defaults import COMPANY, LATEST_LOAD
from tallybridge.sinks import standing
from tallybridge.sources.tables import read_postings_and_entries, read_table
from tallybridge.streaming import journal, matches, running, sweep_fees
from tests.support import (
    SECONDS_PER_DAY,
    create_arrow_table,
    assert_same_rows,
    at,
    create_postings_and_entries,
    list_files_by_partition,
    entry,
    run_duckdb_sql,
    posting,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)

LATE_ARRIVAL_FIELDS = {"loaded_at": at(LATEST_LOAD)}
ALL_LOAD_CUTOFFS = [
    "2020-01-01",
    "2024-02-01",
    "2025-01-01",
    "2025-04-01",
    LATEST_LOAD,
    "2025-07-01",
]
SOURCE_TABLES = ("bank_postings", "register_entries")
ORDER_DEPENDENT_QUERIES = {
    streams.stream_daily_turnover: streams_sql.STREAM_DAILY_TURNOVER,
    streams.stream_fee_transfer: streams_sql.STREAM_FEE_TRANSFER,
    streams.stream_reconciliation: streams_sql.STREAM_RECONCILIATION,
}


class PowerCut(Exception):
    """Injected failure that simulates a job crash."""


@pytest.fixture
def cut_power(monkeypatch):
    """Inject a failure into a table's n-th write, leaving one rewritten partition missing."""

    def inject_failure(table_dir, write_no):
        snapshots = [{}]

        def write_marker_or_fail(spark, path, text):
            if path.endswith(f"/{table_dir.name}") and text == "ready":
                if len(snapshots) == write_no:
                    shutil.rmtree(
                        table_dir
                        / min(get_rewritten_partitions(table_dir, snapshots[-1]))
                    )
                    monkeypatch.undo()
                    raise PowerCut
                snapshots.append(list_files_by_partition(table_dir))
            write_marker(spark, path, text)

        monkeypatch.setattr(standing, "write_marker", write_marker_or_fail)

    return inject_failure


def get_rewritten_partitions(table_dir, files_before):
    return {
        name
        for name, files in list_files_by_partition(table_dir).items()
        if files != files_before.get(name)
    }


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    last_batch_no = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_no}*"),
        *commits_dir.glob(f".{last_batch_no}.*"),
    ]:
        path.unlink()


def simulate_incremental_loads(source_dir, data_dir, cutoffs):
    """Copy the source tables to ``data_dir`` in batches by load time, yielding after each batch."""
    for batch_no, (start, end) in enumerate(
        pairwise(map(at, ["1900-01-01", *cutoffs, "2100-01-01"]))
    ):
        for name in SOURCE_TABLES:
            rows = [
                r
                for r in read_table_rows(source_dir, name)
                if start <= r["loaded_at"] < end
            ]
            (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(name, rows),
                data_dir / f"{name}.parquet" / f"part-{batch_no}",
            )
        yield


def test_merge_is_order_independent_and_idempotent(spark, tangled_dir, tmp_path):
    postings = read_table(spark, tangled_dir, "bank_postings")
    for load_filter in (
        "loaded_at >= '2025-06-01'",
        "loaded_at < '2025-01-01'",
        "true",
    ):
        merged = posting_table.merge_postings(
            postings.filter(load_filter), str(tmp_path)
        )
    assert_same_rows(
        merged, run_duckdb_sql(tangled_dir, history_sql.UPSERT_BANK_POSTINGS)
    )

    rejected = (
        posting_table.get_rejected_postings_table(spark, str(tmp_path))
        .read()
        .drop("load_month")
    )
    missing_key_rows = postings.filter(
        "nvl(provider_name, '') = '' OR nvl(transaction_id, '') = ''"
    )
    assert_same_rows(rejected, missing_key_rows)


def test_merge_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "standing_postings").mkdir()
    (tmp_path / "standing_postings" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        posting_table.merge_postings(
            create_postings_and_entries(spark, [posting(1)], [])[0], str(tmp_path)
        )
    assert (tmp_path / "standing_postings" / "notes.txt").read_text() == "keep me"


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def merge(rows):
        return posting_table.merge_postings(
            create_postings_and_entries(spark, rows, [])[0], str(tmp_path)
        )

    merge([posting(1, credit=5), posting(2, credit=6, loaded_at=at("2024-02-01"))])
    files_before = list_files_by_partition(tmp_path / "standing_postings")
    merged = merge(
        [
            posting(3, credit=None, transaction_id="s2", **LATE_ARRIVAL_FIELDS),
            posting(4, **LATE_ARRIVAL_FIELDS),
        ]
    )

    assert to_sorted_tuples(merged.select("posting_id", "credit")) == [
        (1, 5),
        (3, None),
        (4, 0),
    ]
    rewritten = get_rewritten_partitions(tmp_path / "standing_postings", files_before)
    assert rewritten == {"load_month=2024-02", "load_month=2025-06"}


@pytest.mark.parametrize("write_no", [1, 2])
@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (
            history.upsert_bank_postings,
            "standing_postings",
            history_sql.UPSERT_BANK_POSTINGS,
        ),
        (
            history.refresh_monthly_base,
            "dashboard_feed",
            history_sql.REFRESH_MONTHLY_BASE,
        ),
    ],
    ids=["postings", "feed"],
)
def test_job_recovers_from_failure_during_partition_swap(
    spark, tangled_dir, tmp_path, cut_power, query, table, sql, write_no
):
    cut_power(tmp_path / table, write_no)
    with pytest.raises(PowerCut):
        query(spark, tangled_dir, str(tmp_path))
    assert_same_rows(
        query(spark, tangled_dir, str(tmp_path)), run_duckdb_sql(tangled_dir, sql)
    )


def test_refresh_rewrites_only_months_affected_by_late_sweeps_and_transaction_ids(
    spark, tangled_dir, tmp_path
):
    postings = [
        posting(1, "2024-01-31", credit=100),
        posting(2, "2024-03-01", debit=100, commission=3, **LATE_ARRIVAL_FIELDS),
        posting(3, "2024-04-30", credit=200),
        posting(4, "2024-06-01", debit=200, commission=4),
        posting(5, "2024-07-01", credit=300, commission=5),
    ]
    entries = [
        entry(1, "2024-01-31", 100),
        entry(2, "2024-02-10", 50, transaction_id="r1"),
        entry(3, "2024-04-30", 200),
        entry(4, "2024-07-01", 300),
        entry(5, "2024-08-01", 70, transaction_id="r3", **LATE_ARRIVAL_FIELDS),
    ]
    source_dfs = create_postings_and_entries(spark, postings, entries)
    tariffs = read_table(spark, tangled_dir, "tariffs")
    initial_dfs = [df.filter(f"loaded_at < '{LATEST_LOAD}'") for df in source_dfs]
    dashboard_feed.build_feed(*initial_dfs, tariffs, COMPANY, str(tmp_path))
    files_before = list_files_by_partition(tmp_path / "dashboard_feed")
    refresh = partial(
        dashboard_feed.refresh_feed, *source_dfs, tariffs, COMPANY, str(tmp_path)
    )

    feed = refresh(LATEST_LOAD)
    assert_same_rows(
        feed.drop("row_state"), monthly_base(*source_dfs, tariffs, COMPANY)
    )
    assert to_sorted_tuples(
        feed.select("year_month", "outcome_commissions", "row_state")
    ) == [
        ("2024-01", 3, "changed"),
        ("2024-02", 3, "changed"),
        ("2024-04", 4, "same"),
        ("2024-07", 5, "same"),
        ("2024-08", 4, "new"),
    ]
    rewritten = get_rewritten_partitions(tmp_path / "dashboard_feed", files_before)
    assert rewritten == {
        "year_month=2024-01",
        "year_month=2024-02",
        "year_month=2024-08",
    }

    files_before = list_files_by_partition(tmp_path / "dashboard_feed")
    assert to_sorted_tuples(refresh("2026-01-01").select("row_state").distinct()) == [
        ("same",)
    ]
    assert not get_rewritten_partitions(tmp_path / "dashboard_feed", files_before)


@pytest.mark.parametrize("seed", range(4))
def test_refresh_with_random_late_rows_matches_full_rebuild(spark, tmp_path, seed):
    rng = random.Random(seed)
    dates = [
        f"{2020 + rng.randrange(4)}-{rng.randrange(1, 13):02}-28" for _ in range(40)
    ] + [None]
    postings = [
        posting(
            i,
            rng.choice(dates),
            *rng.choice([(100, 0), (0, 100), (100, 100)]),
            commission=i,
        )
        for i in range(50)
    ]
    ids = [None, *map(str, range(50))]
    entries = [
        entry(i, rng.choice(dates), 100, transaction_id=rng.choice(ids))
        for i in range(70)
    ]
    for row in rng.sample(postings, 6) + rng.sample(entries, 3):
        row.update(LATE_ARRIVAL_FIELDS)
    data_dir = write_tables(tmp_path, bank_postings=postings, register_entries=entries)
    expected = run_duckdb_sql(data_dir, history_sql.REFRESH_MONTHLY_BASE)
    assert_same_rows(history.refresh_monthly_base(spark, data_dir), expected)


@pytest.mark.parametrize("query", ORDER_DEPENDENT_QUERIES)
def test_stream_result_is_independent_of_batch_boundaries_and_replay(
    spark, tangled_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(journal, "FAN_IN", 2)
    run = partial(query, spark, str(tmp_path / "data"), str(tmp_path))
    for _ in simulate_incremental_loads(
        tangled_dir, tmp_path / "data", ALL_LOAD_CUTOFFS
    ):
        result = run()
    expected = run_duckdb_sql(tangled_dir, ORDER_DEPENDENT_QUERIES[query])
    assert_same_rows(result, expected)
    delete_last_commit(tmp_path)
    assert_same_rows(run(), expected)


def test_journal_compaction_retains_all_batches_and_limits_folder_count():
    batch_counts = {}
    for batch_no in range(5_000):
        target, *retained = journal._list_batch_folders(batch_no)
        previous = journal._list_batch_folders(batch_no - 1)
        assert target not in previous
        batch_counts[target] = 1 + sum(
            batch_counts[folder] for folder in previous if folder not in retained
        )
        assert (
            sum(batch_counts[folder] for folder in (target, *retained)) == batch_no + 1
        )
    assert len(batch_counts) < 50


def test_single_row_batch_does_not_rewrite_existing_files(spark, tangled_dir, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    next(simulate_incremental_loads(tangled_dir, data_dir, []))
    streams.stream_fee_transfer(spark, str(data_dir), str(output_dir))
    files_before = set(output_dir.rglob("*.parquet"))

    late_batch = create_arrow_table(
        "bank_postings", [posting(9_999, "2024-03-31 01:45:00", 5, commission=1)]
    )
    pq.write_table(late_batch, data_dir / "bank_postings.parquet" / "late")
    fees = streams.stream_fee_transfer(spark, str(data_dir), str(output_dir))
    assert to_sorted_tuples(fees.filter("posting_id = 9999")) == [(9_999, 9_999, 1)]
    files_after = set(output_dir.rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before) <= 4
    )


def test_running_streams_update_results_as_rows_arrive(spark, tmp_path):
    tables = ("bank_postings", "register_entries")
    output_dir = str(tmp_path / "out")
    for table in tables:
        (tmp_path / f"{table}.parquet").mkdir()
    postings, entries = (
        running.read_table_stream(spark, str(tmp_path), table) for table in tables
    )
    trigger = {"processingTime": "100 milliseconds"}
    queries = [
        sweep_fees.start_fee_transfer(postings, output_dir, trigger),
        matches.start_reconciliation(postings, entries, output_dir, trigger),
    ]

    def ingest_and_get_fee_and_entry_id(table, row):
        pq.write_table(create_arrow_table(table, [row]), tmp_path / "upload")
        (tmp_path / "upload").rename(
            tmp_path / f"{table}.parquet" / row["transaction_id"]
        )
        # Wait twice: the first call may return after a poll that started before the file existed.
        for query in queries * 2:
            query.processAllAvailable()
        (fee,) = sweep_fees.get_credit_fees_journal(spark, output_dir).read().collect()
        (match,) = matches.read_current_reconciliation(spark, output_dir).collect()
        return fee.fee, match.entry_id

    try:
        assert ingest_and_get_fee_and_entry_id(
            tables[0], posting(1, 0, credit=100)
        ) == (0, None)
        assert ingest_and_get_fee_and_entry_id(
            tables[0], posting(2, 60 * SECONDS_PER_DAY, 0, 100, 2)
        ) == (2, None)
        assert ingest_and_get_fee_and_entry_id(tables[1], entry(7, 0, 100)) == (2, 7)
        assert ingest_and_get_fee_and_entry_id(
            tables[0], posting(3, 30 * SECONDS_PER_DAY, 0, 40, 1)
        ) == (0, 7)
    finally:
        for query in queries:
            query.stop()


def test_successive_refreshes_do_not_double_count_loads(spark, tangled_dir, tmp_path):
    source_dfs = read_postings_and_entries(spark, tangled_dir)
    tariffs = read_table(spark, tangled_dir, "tariffs")

    def get_inputs_before(cutoff):
        return (
            *[df.filter(f"loaded_at < '{cutoff}'") for df in source_dfs],
            tariffs,
            COMPANY,
        )

    dashboard_feed.build_feed(*get_inputs_before(LATEST_LOAD), str(tmp_path))
    for cutoff in ("2025-07-01", "2026-01-01", "2026-01-01"):
        feed = dashboard_feed.refresh_feed(
            *get_inputs_before(cutoff), str(tmp_path), LATEST_LOAD
        )
    assert_same_rows(
        feed, run_duckdb_sql(tangled_dir, history_sql.REFRESH_MONTHLY_BASE)
    )


def test_streams_preserve_session_config_and_leave_no_active_queries(
    spark, tangled_dir
):
    conf_before = spark.conf.getAll
    streams.stream_dedup_postings(spark, tangled_dir)
    streams.stream_register_validation(spark, tangled_dir)
    assert spark.conf.getAll == conf_before
    assert not spark.streams.active


def test_stream_recovers_from_failure_during_partition_swap(
    spark, tangled_dir, tmp_path, cut_power
):
    run = partial(
        streams.stream_daily_turnover, spark, str(tmp_path / "data"), str(tmp_path)
    )
    cut_power(tmp_path / "daily_turnover", 2)
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        for _ in simulate_incremental_loads(
            tangled_dir, tmp_path / "data", [LATEST_LOAD]
        ):
            run()
    assert_same_rows(
        run(), run_duckdb_sql(tangled_dir, streams_sql.STREAM_DAILY_TURNOVER)
    )


def test_stream_recovers_from_failure_between_table_writes(
    spark, tangled_dir, tmp_path, monkeypatch
):
    def write_marker_or_fail(spark, path, batch_no):
        if "month_ends" in path and batch_no == "1":
            monkeypatch.undo()
            raise PowerCut
        write_marker(spark, path, batch_no)

    monkeypatch.setattr(journal, "write_marker", write_marker_or_fail)
    run = partial(
        streams.stream_fee_transfer, spark, str(tmp_path / "data"), str(tmp_path)
    )
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        for _ in simulate_incremental_loads(
            tangled_dir, tmp_path / "data", [LATEST_LOAD]
        ):
            run()
    assert_same_rows(
        run(), run_duckdb_sql(tangled_dir, streams_sql.STREAM_FEE_TRANSFER)
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_statement_ingest, "statement_files"),
        (streams.stream_register_validation, "register_files"),
        (streams.stream_dedup_postings, "bank_postings"),
        (streams.stream_fee_alerts, "bank_postings"),
        (streams.stream_daily_turnover, "register_entries"),
        (streams.stream_fee_transfer, "bank_postings"),
        (streams.stream_reconciliation, "register_entries"),
    ],
)
def test_stream_processes_appended_rows_exactly_once(
    spark, tangled_dir, tmp_path, query, table
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    shutil.copytree(tangled_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.*"))
    (data_dir / f"{table}.parquet").mkdir()
    rows = read_table_rows(tangled_dir, table)
    for batch_no in range(3):
        batch = create_arrow_table(table, rows[batch_no::3])
        pq.write_table(
            batch, data_dir / f"{table}.parquet" / f"part-{batch_no}.parquet"
        )
        if batch_no == 2:
            delete_last_commit(output_dir)
        result = query(spark, str(data_dir), str(output_dir))
    assert_same_rows(result, query(spark, tangled_dir))
