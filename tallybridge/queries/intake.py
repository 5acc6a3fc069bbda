"""Queries for ingesting and validating raw data deliveries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallybridge.jobs import closing, intake
from tallybridge.operators import deliveries, validation
from tallybridge.queries.defaults import read_accepted_currencies, resolve_output_folder
from tallybridge.sources import archives, statements
from tallybridge.sources.register import register_text_from_files
from tallybridge.sources.tables import read_table


def merge_bank_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge zipped statements with different delimiters and schemas into one validated table."""
    return intake.merge_archives(
        read_table(spark, data_dir, "statement_archives"),
        resolve_output_folder(spark, output_dir),
        read_accepted_currencies(spark, data_dir),
    )


def load_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the register exports into a validated, typed ledger that is ready for matching."""
    return intake.load_entries(
        register_text_from_files(read_table(spark, data_dir, "register_files")),
        resolve_output_folder(spark, output_dir),
        read_accepted_currencies(spark, data_dir),
    ).drop("row_index")


def validate_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every field in the statement feed that fails format validation."""
    return intake.validate(
        _read_feed_text(spark, data_dir),
        validation.statement_rules(read_accepted_currencies(spark, data_dir)),
        intake.FEED_RECORD,
        resolve_output_folder(spark, output_dir),
        "statement",
    )


def validate_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every field in the register exports that fails format validation."""
    return intake.validate(
        register_text_from_files(read_table(spark, data_dir, "register_files")),
        validation.register_rules(read_accepted_currencies(spark, data_dir)),
        intake.EXPORT_RECORD,
        resolve_output_folder(spark, output_dir),
        "register",
    )


def validation_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a readable validation log: a status per source, then one message per violation."""
    output_dir = resolve_output_folder(spark, output_dir)
    merged_statements, register = closing.load_deliveries(
        spark, data_dir, read_accepted_currencies(spark, data_dir)
    )
    merged_statements.report_unreadable(output_dir)
    return merged_statements.write_log(output_dir).union(register.write_log(output_dir))


def quarantine_statement_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid feed records, quarantine invalid ones with reasons, and summarize each batch."""
    return intake.quarantine_records(
        read_table(spark, data_dir, "statement_records"),
        resolve_output_folder(spark, output_dir),
        read_accepted_currencies(spark, data_dir),
    )


def statement_quality_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed values per field in each bank's statement files."""
    files = read_table(spark, data_dir, "statement_files")
    raw_statements = statements.statement_text_from_files(files, ["file_id", "sender"])
    rules = validation.statement_rules(read_accepted_currencies(spark, data_dir))
    return validation.count_failures(raw_statements, rules, ["sender"])


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List what each archive holds, and which archives and members cannot be read."""
    members = archives.extract_archive_members(
        read_table(spark, data_dir, "statement_archives")
    )
    return archives.build_member_inventory(members)


def detect_statement_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each statement file's delimiter, header and layout."""
    files = read_table(spark, data_dir, "statement_files")
    return statements.statement_dialects(files.select("file_id", "csv_text"))


def parse_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse statement files of any layout into records of column names and values."""
    files = read_table(spark, data_dir, "statement_files")
    return statements.raw_statement_records(files, ["file_id"])


def normalize_statement_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize feed records with different layouts to the typed, ten-column statement schema."""
    return statements.cast_statements(_read_feed_text(spark, data_dir))


def statement_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift (delimiter or column changes) in each bank's files."""
    files = read_table(spark, data_dir, "statement_files")
    return deliveries.detect_schema_drift(statements.statement_dialects(files))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deliveries of archives, statements and register exports."""
    columns_by_table = {
        "statement_archives": ("archive_id", "archive_name", "zip_bytes"),
        "statement_files": ("file_id", "file_name", "csv_text"),
        "register_files": ("export_id", "file_name", "csv_text"),
    }
    fingerprints = [
        deliveries.fingerprints(
            read_table(spark, data_dir, table), table, *columns_by_table[table]
        )
        for table in columns_by_table
    ]
    return deliveries.find_duplicate_deliveries(reduce(DataFrame.union, fingerprints))


def _read_feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "statement_records")
    return statements.statement_text_from_cells(records, intake.FEED_RECORD)
