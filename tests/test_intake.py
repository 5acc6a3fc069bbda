"""Tests for ingestion against a pure-Python reference. Malformed inputs are synthetic."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybridge.jobs.intake import InvalidDataError, load_entries, merge_archives
from tallybridge.operators import validation
from tallybridge.operators.validation_log import FIELD_ORDER
from tallybridge.queries import intake, streams
from tallybridge.schemas import REGISTER_FIELDS, STATEMENT_FIELDS, schema_of
from tallybridge.sinks.datasets import read_csv, write_csv
from tallybridge.sources import archives, register, statements
from tallybridge.sources.deliveries import read_archives, read_register_exports
from tallybridge.sources.tables import read_table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    create_df,
    posting,
    setting,
    read_table_rows,
    to_sorted_tuples,
    create_zip,
)

REGISTER_HEADER = ",".join(REGISTER_FIELDS)
VALID_ENTRY = "Acme_USD,2025-7-1 1:2:3,00123,,,outcome,USD,5,,NA"


def compute_expected_register_checks(data_dir):
    currencies = {row["code"] for row in read_table_rows(data_dir, "currency_codes")}
    for export in read_table_rows(data_dir, "register_files"):
        for index, cells in enumerate(by_hand.parse_register_cells(export["csv_text"])):
            for field, is_valid in by_hand.validate_register_cells(
                cells, currencies
            ).items():
                yield export, index, field, cells[field], is_valid


def count_checks_and_failures(checks):
    """Return the number of checks and failures for each group and field."""
    check_counts = Counter((group, field) for group, field, _ in checks)
    failure_counts = Counter(
        (group, field) for group, field, is_valid in checks if not is_valid
    )
    return [(*key, check_counts[key], failure_counts[key]) for key in check_counts]


def read_verdict(spark, path):
    return spark.read.csv(str(path), header=True, inferSchema=True).first()


def test_merges_archives_and_round_trips_csv_output(spark, data_dir, tmp_path):
    expected = by_hand.parse_archive_rows(
        read_table_rows(data_dir, "statement_archives")
    )
    assert_same_rows(
        intake.merge_bank_statements(spark, data_dir, str(tmp_path)), expected
    )

    written = read_csv(
        spark, str(tmp_path), "statements", schema_of(**STATEMENT_FIELDS)
    )
    assert_same_rows(written, [row[3:] for row in expected])
    verdict = read_verdict(spark, tmp_path / "statement_verdict")
    assert (verdict.n_records, verdict.is_valid) == (len(expected), False)


def test_inventory_lists_all_members_and_unreadable_archives(spark, data_dir):
    def get_status(name, content):
        if name.endswith("/"):
            return "folder"
        return {None: "not_utf8", "": "empty"}.get(
            by_hand.try_decode_utf8(content), "text"
        )

    expected = []
    for archive in read_table_rows(data_dir, "statement_archives"):
        members = [
            (
                member_no,
                name,
                len(content),
                hashlib.sha256(content).hexdigest(),
                get_status(name, content),
            )
            for member_no, name, content in by_hand.extract_zip_members(
                archive["zip_bytes"]
            )
        ]
        rows = members or [(0, None, None, None, "unreadable")]
        expected += [(archive["archive_id"], *row) for row in rows]
    assert_same_rows(intake.archive_member_inventory(spark, data_dir), expected)


def test_reports_unreadable_archives_and_members(spark, tangled_dir, tmp_path):
    intake.merge_bank_statements(spark, tangled_dir, str(tmp_path))
    reported = spark.read.csv(
        str(tmp_path / "unreadable_members"), header=True, inferSchema=True
    )
    inventory = intake.archive_member_inventory(spark, tangled_dir)
    unreadable = inventory.filter("status IN ('unreadable', 'not_utf8')").select(
        reported.columns
    )
    assert unreadable.filter("status = 'unreadable'").count() >= 5
    assert_same_rows(reported, unreadable)


def test_strict_merge_raises_on_corrupt_archive(spark, tmp_path):
    corrupt_df = create_df(
        spark, "statement_archives", [{"archive_id": 1, "zip_bytes": b"timed out"}]
    )
    with pytest.raises(InvalidDataError, match="1 archives or members cannot be read"):
        merge_archives(corrupt_df, str(tmp_path), strict=True)


def test_verifies_large_archive_before_emitting_members(spark):
    valid_zip = create_zip([(f"{i}.txt", "x" * 12_000_000) for i in range(4)])
    # Corrupt one byte in the last member's data.
    offset = valid_zip.index(b"3.txt") + 500
    corrupt_zip = (
        valid_zip[:offset] + bytes([valid_zip[offset] ^ 0xFF]) + valid_zip[offset + 1 :]
    )
    rows = [
        {"archive_id": 1, "zip_bytes": valid_zip},
        {"archive_id": 2, "zip_bytes": corrupt_zip},
    ]
    members = archives.extract_archive_members(
        create_df(spark, "statement_archives", rows)
    )
    assert_same_rows(
        archives.build_member_inventory(members).select(
            "archive_id", "member_no", "n_bytes"
        ),
        [*[(1, member_no, 12_000_000) for member_no in (1, 2, 3, 4)], (2, 0, None)],
    )


def test_detects_statement_dialects(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "statement_files"):
        text = file["csv_text"]
        header, _ = by_hand.split_statement(text)
        required_cols = {
            "columns": {"debit", "credit"},
            "flag": {"Debi/Credit", "amount"},
        }
        layout = next(
            (name for name in required_cols if required_cols[name] <= set(header)),
            "unknown",
        )
        description_col = next(
            (name for name in ("payment info", "description") if name in header), None
        )
        delimiter_info = (
            text.count(","),
            text.count(";"),
            by_hand.detect_statement_delimiter(text),
        )
        expected.append(
            (file["file_id"], *delimiter_info, header or None, layout, description_col)
        )
    assert_same_rows(intake.detect_statement_dialects(spark, data_dir), expected)


def test_parses_raw_statement_records(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "statement_files"):
        header, body = by_hand.split_statement(file["csv_text"])
        expected += [
            (file["file_id"], i, header, cells) for i, cells in enumerate(body, start=1)
        ]
    assert_same_rows(intake.parse_statement_files(spark, data_dir), expected)


def test_detects_layout_drift(spark, data_dir, any_slicing):
    expected, latest_by_sender = [], {}
    files = read_table_rows(data_dir, "statement_files")
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        cols = set(by_hand.split_statement(file["csv_text"])[0])
        delimiter = by_hand.detect_statement_delimiter(file["csv_text"])
        sender = file["sender"]
        if sender is None or not cols:
            continue
        prev_id, prev_delimiter, prev_cols = latest_by_sender.get(
            sender, (None, delimiter, cols)
        )
        changes = (
            delimiter != prev_delimiter,
            sorted(cols - prev_cols),
            sorted(prev_cols - cols),
        )
        if any(changes):
            expected.append((file["file_id"], sender, prev_id, *changes))
        latest_by_sender[sender] = file["file_id"], delimiter, cols
    assert_same_rows(intake.statement_layout_drift(spark, data_dir), expected)


def test_counts_validation_failures_per_sender(spark, data_dir):
    currencies = {row["code"] for row in read_table_rows(data_dir, "currency_codes")}
    checks = [
        (file["sender"], field, is_valid)
        for file in read_table_rows(data_dir, "statement_files")
        for cells in by_hand.parse_statement_cells(file["csv_text"])
        for field, is_valid in by_hand.validate_statement_cells(
            cells, currencies
        ).items()
    ]
    assert_same_rows(
        intake.statement_quality_by_sender(spark, data_dir),
        count_checks_and_failures(checks),
    )


def test_large_file_spans_partitions_and_preserves_record_numbers(spark):
    text = "transaction_id|description\n" + "".join(
        f'{i}|"a\n{i}"\n\n' for i in range(1, 9_001)
    )
    files = create_df(spark, "statement_files", [{"file_id": 1, "csv_text": text}])
    records = statements.statement_text_from_files(
        files, ["file_id"], delimiter="|", preamble=0
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows = to_sorted_tuples(
            records.select("record_no", "description", F.spark_partition_id())
        )
    assert [row[:2] for row in rows] == [(i, f"a\n{i}") for i in range(1, 9_001)]
    assert len({row[2] for row in rows}) > 1


def test_rejects_invalid_delimiter(spark):
    with pytest.raises(ValueError, match="cannot delimit"):
        statements.raw_statement_records(
            create_df(spark, "statement_files", []), ["file_id"], '"'
        )


def test_loads_register(spark, data_dir):
    expected = []
    for export in read_table_rows(data_dir, "register_files"):
        for cells in by_hand.parse_register_cells(export["csv_text"]):
            filled_cells = {**cells, "provider_name": cells["provider_name"] or "nan"}
            client = cells["account_name"] and cells["account_name"][:-4]
            fields = by_hand.cast_cells(filled_cells, REGISTER_FIELDS)
            expected.append((export["export_id"], *fields, client))
    assert_same_rows(intake.load_register(spark, data_dir), expected)


def test_register_violations_and_verdict(spark, data_dir, tmp_path):
    expected = [
        (export["export_id"], index, field, value)
        for export, index, field, value, is_valid in compute_expected_register_checks(
            data_dir
        )
        if not is_valid
    ]
    assert_same_rows(intake.validate_register(spark, data_dir, str(tmp_path)), expected)
    assert len({row[2] for row in expected}) == 9

    verdict = read_verdict(spark, tmp_path / "register_verdict")
    assert verdict[1:] == (len({row[:2] for row in expected}), len(expected), False)


def test_strict_load_accepts_valid_data_and_raises_on_invalid_data(spark, tmp_path):
    def load(record):
        rows = [{"export_id": 1, "csv_text": f"{REGISTER_HEADER}\n{record}\n"}]
        raw_df = register.register_text_from_files(
            create_df(spark, "register_files", rows)
        )
        return load_entries(raw_df, str(tmp_path), strict=True)

    loaded = load(VALID_ENTRY).select("transaction_id", "provider_name", "commentary")
    assert to_sorted_tuples(loaded) == [("00123", "nan", "NA")]
    assert read_verdict(spark, tmp_path / "register_verdict").is_valid
    with pytest.raises(InvalidDataError, match="1 of 1 register records"):
        load(VALID_ENTRY.replace("outcome", "refund"))


def test_split_register_scan_matches_whole_file_read(
    spark, tangled_dir, tmp_path, any_slicing
):
    edge_case_entry = 'ab, x ,5" disk,1,"A, ""B""",income,EUR,1e3,0,"two\n\n"",\n"'
    texts = [
        export["csv_text"] for export in read_table_rows(tangled_dir, "register_files")
    ]
    texts += [
        f"\ufeff{REGISTER_HEADER}\n{VALID_ENTRY}\n\n" + f"{edge_case_entry}\r\n" * 2_100
    ]
    texts += [
        f'{REGISTER_HEADER}\n"never closed\n{VALID_ENTRY}',
        f"\n{REGISTER_HEADER}\n",
    ]
    for file_no, text in enumerate(texts):
        (tmp_path / f"{file_no}.{'csv' if file_no % 2 else 'CSV'}").write_bytes(
            text.encode()
        )
    expected = register.register_text_from_files(
        read_register_exports(spark, str(tmp_path))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "9000"):
        scanned = register.scan_register_csv(spark, str(tmp_path))
    assert expected.count() == sum(
        len(list(by_hand.parse_register_cells(text))) for text in texts
    )
    assert_same_rows(scanned, expected)


def test_every_archive_in_directory_is_read_or_reported(spark, tmp_path):
    statement = create_zip([("s.csv", "1\n2\n3\n4\n5\ncredit,debit\n7,0\n")])
    files = dict.fromkeys(["a.zip", "B.ZIP", "_c.zip", ".old/d.zip"], statement)
    files["empty.zip"] = b""
    (tmp_path / "in" / ".old").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    def get_archive_names(df):
        return sorted(row.archive_id.rpartition("/in/")[2] for row in df.collect())

    merged = merge_archives(read_archives(spark, str(tmp_path / "in")), str(tmp_path))
    assert get_archive_names(merged) == ["B.ZIP", "a.zip"]
    reported = spark.read.csv(str(tmp_path / "unreadable_members"), header=True)
    assert get_archive_names(reported) == [".old/d.zip", "_c.zip", "empty.zip"]


def test_rejects_hidden_register_export(spark, tmp_path):
    (tmp_path / "_march.csv").write_text(f"{REGISTER_HEADER}\n{VALID_ENTRY}\n")
    with pytest.raises(ValueError, match="_march.csv"):
        read_register_exports(spark, str(tmp_path))


def test_each_archive_is_read_once(spark, tangled_dir, tmp_path):
    archives_df = read_table(spark, tangled_dir, "statement_archives")
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    merge_archives(
        archives_df.mapInArrow(count_reads, archives_df.schema), str(tmp_path)
    ).collect()
    assert read_count.value == archives_df.count()


def test_validation_log_numbers_every_violation_and_is_written_in_order(
    spark, data_dir, tmp_path, any_slicing
):
    currencies = {row["code"] for row in read_table_rows(data_dir, "currency_codes")}
    statement_records = [
        (
            archive["archive_id"],
            cells,
            by_hand.validate_statement_cells(cells, currencies),
        )
        for archive in read_table_rows(data_dir, "statement_archives")
        for _, _, content in by_hand.extract_zip_members(archive["zip_bytes"])
        for cells in by_hand.parse_statement_cells(
            by_hand.try_decode_utf8(content) or ""
        )
    ]
    register_records = [
        (export["export_id"], cells, by_hand.validate_register_cells(cells, currencies))
        for export in read_table_rows(data_dir, "register_files")
        for cells in by_hand.parse_register_cells(export["csv_text"])
    ]
    log = intake.validation_log(spark, data_dir, str(tmp_path))

    for dataset, folder, title, null_text, records in (
        (
            "statements",
            "statement_log",
            "Merging and Validating Banks' Records",
            "None",
            statement_records,
        ),
        ("register", "register_log", "Register Validation", "nan", register_records),
    ):
        lines = [(None, None, None, f"{title}: Validation errors found:")]
        for row_no, (source_id, cells, checks) in enumerate(
            sorted(records, key=lambda r: r[0])
        ):
            for field in (
                field for field in FIELD_ORDER if not checks.get(field, True)
            ):
                value = null_text if cells[field] is None else cells[field]
                message = f"{title} Row {row_no}: Invalid {field} '{value}'"
                lines.append((source_id, row_no, field, message))
        expected = [(dataset, line_no, *line) for line_no, line in enumerate(lines)]
        assert_same_rows(log.filter(F.col("dataset") == dataset), expected)
        written = by_hand.read_csv_dataset(tmp_path / folder)
        assert [row[-1] for row in written] == [line[-1] for line in lines]
    assert (tmp_path / "unreadable_members").exists()


def test_validation_log_reports_success_without_violations(spark, empty_dir):
    assert to_sorted_tuples(
        intake.validation_log(spark, empty_dir).select("line_no", "message")
    ) == [
        (
            0,
            "Merging and Validating Banks' Records: All data has been uploaded and is valid.",
        ),
        (0, "Register Validation: All data has been uploaded and is valid."),
    ]


@pytest.mark.parametrize(
    ("query", "name", "missing"),
    [
        (intake.validate_statements, "statement_violations", "None"),
        (intake.validate_register, "register_violations", "nan"),
    ],
)
def test_violations_are_written_with_a_message(
    spark, tangled_dir, tmp_path, query, name, missing
):
    violations = query(spark, tangled_dir, str(tmp_path))
    expected = [
        (
            *keys,
            field,
            value,
            f"Invalid {field} '{missing if value is None else value}'",
        )
        for *keys, field, value in violations.collect()
    ]
    schema = violations.withColumn("message", F.lit("")).schema
    assert_same_rows(read_csv(spark, str(tmp_path), name, schema), expected)
    assert expected


def test_split_register_scan_preserves_row_order(spark, tmp_path, tiny_slices):
    lines = [VALID_ENTRY.replace("00123", str(i)) for i in range(2_000)]
    (tmp_path / "register.csv").write_text("\r\n".join([REGISTER_HEADER, *lines]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        scanned = register.scan_register_csv(spark, str(tmp_path))
    expected = [(i, str(i)) for i in range(2_000)]
    assert_same_rows(scanned.select("row_index", "transaction_id"), expected)


def test_validation_rule_can_be_overridden(spark, tangled_dir):
    raw_df = register.register_text_from_files(
        read_table(spark, tangled_dir, "register_files")
    )
    rules = {
        **validation.register_rules(),
        "transaction_id": F.col("transaction_id") != "NA",
    }
    violations = validation.explode_failures(
        validation.with_failures(raw_df, rules), []
    )
    assert ("transaction_id", "NA") in to_sorted_tuples(violations)


def test_each_feed_record_is_either_accepted_or_quarantined(spark, data_dir, tmp_path):
    intake.quarantine_statement_records(spark, data_dir, str(tmp_path))
    keys = ["batch_id", "record_no"]
    violations = (
        intake.validate_statements(spark, data_dir).drop("bad_value").distinct()
    )
    normalized = intake.normalize_statement_layouts(spark, data_dir).distinct()

    accepted = spark.read.parquet(str(tmp_path / "accepted_records"))
    assert_same_rows(accepted, normalized.join(violations, keys, "left_anti"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantined_records"))
    assert_same_rows(quarantined.select(*keys, F.explode("failed_fields")), violations)
    feed = read_table(spark, data_dir, "statement_records")
    source_cells = {row[:2]: row.cells for row in feed.collect()}
    assert all(row.cells == source_cells[row[:2]] for row in quarantined.collect())


def test_streaming_statement_ingest_matches_reference(spark, data_dir):
    expected = [
        (file["file_id"], *row)
        for file in read_table_rows(data_dir, "statement_files")
        for row in by_hand.parse_statement_rows(file["csv_text"])
    ]
    assert_same_rows(streams.stream_statement_ingest(spark, data_dir), expected)


def test_streaming_register_validation_counts_daily_failures(spark, data_dir):
    checks = [
        (export["received_at"].date(), field, is_valid)
        for export, _, field, _, is_valid in compute_expected_register_checks(data_dir)
    ]
    assert_same_rows(
        streams.stream_register_validation(spark, data_dir),
        count_checks_and_failures(checks),
    )


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = ["", None, " ", '"', '""', "\\", 'a\\"b', "a\rb", "a\r\nb\n"]
    texts += ["#x", "null", "é" * 50_000]
    rows = [
        posting(
            i,
            "2024-03-31 02:30:00.000001",
            "-0.000001",
            account_name=text,
            description=text,
        )
        for i, text in enumerate(texts)
    ]
    written = create_df(spark, "bank_postings", [*rows, {"posting_id": 0}]).select(
        *STATEMENT_FIELDS
    )
    write_csv(written, str(tmp_path), "statements")
    assert_same_rows(
        read_csv(spark, str(tmp_path), "statements", written.schema), written
    )
