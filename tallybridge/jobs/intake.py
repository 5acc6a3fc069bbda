"""Ingest raw input files: parse, validate, report violations and cast to the target schema."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallybridge.operators import validation_log
from tallybridge.operators.validation import (
    Rules,
    format_violation,
    register_rules,
    statement_rules,
    verdict,
    explode_failures,
    with_failures,
)
from tallybridge.plans.concurrency import run_concurrently
from tallybridge.plans.storage import checkpoint_to_storage, staged
from tallybridge.schemas import STATEMENT_FIELDS
from tallybridge.sinks.datasets import write_csv, write_parquet
from tallybridge.sources.archives import extract_archive_members, decode_members
from tallybridge.sources.currencies import ISO_CURRENCIES
from tallybridge.sources.register import cast_register
from tallybridge.sources.statements import (
    statement_text_from_cells,
    statement_text_from_files,
    cast_statements,
)

ARCHIVE_RECORD = ("archive_id", "member_no", "record_no")
EXPORT_RECORD = ("export_id", "row_index")
FEED_RECORD = ("batch_id", "record_no")

_DATASETS = {
    "statement": validation_log.STATEMENTS,
    "register": validation_log.REGISTER,
}

log = logging.getLogger(__name__)


class InvalidDataError(ValueError):
    """Raised in strict mode when input is unreadable or fails validation."""


@dataclass(frozen=True)
class ValidatedLoad:
    """Records read and validated in a single pass; ``subject`` is 'statement' or 'register'.

    Records are staged in shared storage. ``verdict`` holds the metrics collected during the write.
    """

    subject: str
    row_keys: Sequence[str]
    checked: DataFrame
    verdict: Mapping[str, int]
    unreadable: DataFrame | None = None
    n_unreadable: int = 0

    @property
    def rows(self) -> DataFrame:
        """The records without the ``failures`` column."""
        return self.checked.drop("failures")

    def report(self, output_dir: str, *, strict: bool = False) -> None:
        """Write ``<subject>_violations``, ``<subject>_verdict`` and any ``unreadable_members``.

        Problems are logged. With ``strict``, they fail the job after the reports are written.
        """
        spark = self.checked.sparkSession
        subject = self.subject
        message = format_violation(_DATASETS[subject].missing).alias("message")
        metric_cols = [F.lit(value).alias(name) for name, value in self.verdict.items()]
        violations = explode_failures(self.checked, self.row_keys).select("*", message)
        summary = spark.range(1, numPartitions=1).select(metric_cols)
        run_concurrently(
            spark,
            lambda: write_csv(violations, output_dir, f"{subject}_violations"),
            lambda: write_csv(summary, output_dir, f"{subject}_verdict"),
            lambda: self.report_unreadable(output_dir, strict=strict),
        )
        if self.verdict["is_valid"]:
            log.info("all %d %s records are valid", self.verdict["n_records"], subject)
        else:
            counts_text = "{n_bad_records} of {n_records}".format_map(self.verdict)
            error_message = f"{counts_text} {subject} records are invalid"
            _raise_or_warn(
                f"{error_message}; see {output_dir}/{subject}_violations", strict=strict
            )

    def report_unreadable(self, output_dir: str, *, strict: bool = False) -> None:
        """Write ``unreadable_members`` if the records came from archives."""
        if self.unreadable is not None:
            write_csv(self.unreadable, output_dir, "unreadable_members")
        if self.n_unreadable:
            error_message = f"{self.n_unreadable} archives or members cannot be read"
            _raise_or_warn(
                f"{error_message}; see {output_dir}/unreadable_members", strict=strict
            )

    def write_log(self, output_dir: str) -> DataFrame:
        """Write ``<subject>_log`` sorted by line number and return its lines."""
        dataset = _DATASETS[self.subject]
        lines = checkpoint_to_storage(
            validation_log.build_log_lines(self.checked, self.row_keys, dataset)
        )
        write_csv(lines.orderBy("line_no"), output_dir, f"{self.subject}_log")
        return lines


def check_archives(
    archives: DataFrame, currencies: Collection[str] = ISO_CURRENCIES
) -> ValidatedLoad:
    """Unzip, parse, validate and cast all postings, tracking unreadable input in the same pass."""
    members = decode_members(extract_archive_members(archives))
    raw_df = statement_text_from_files(
        members, ["archive_id", "member_no", "lost"], keep_empty=True
    )
    is_record = F.col("record_no").isNotNull()
    typed_df = cast_statements(with_failures(raw_df, statement_rules(currencies)))
    staged_df, metrics = _store_checked_records(
        typed_df.withColumn("failures", F.when(is_record, F.col("failures"))),
        F.count("lost").alias("n_lost"),
    )
    unreadable_df = staged_df.filter("lost IS NOT NULL").select(
        "archive_id", "member_no", "lost.*"
    )
    n_unreadable = metrics.pop("n_lost")
    records = staged_df.filter(is_record).drop("lost")
    return ValidatedLoad(
        "statement", ARCHIVE_RECORD, records, metrics, unreadable_df, n_unreadable
    )


def check_register(
    register_text: DataFrame, currencies: Collection[str] = ISO_CURRENCIES
) -> ValidatedLoad:
    """Validate and cast the records read by ``sources.register``."""
    typed_df = cast_register(with_failures(register_text, register_rules(currencies)))
    return ValidatedLoad("register", EXPORT_RECORD, *_store_checked_records(typed_df))


def write_statements(postings: DataFrame, output_dir: str) -> None:
    """Write the ten statement fields of all postings to ``statements``."""
    write_csv(postings.select(*STATEMENT_FIELDS), output_dir, "statements")


def run_with_validation_reports[T](
    loads: Sequence[ValidatedLoad],
    output_dir: str,
    task: Callable[[], T],
    *,
    strict: bool = False,
) -> T:
    """Run ``task`` while writing validation reports; with ``strict``, only after the loads pass."""
    spark = loads[0].checked.sparkSession
    report_tasks = [partial(load.report, output_dir, strict=strict) for load in loads]
    if not strict:
        return run_concurrently(spark, task, *report_tasks)[0]
    run_concurrently(spark, *report_tasks)
    return task()


def merge_archives(
    archives: DataFrame,
    output_dir: str,
    currencies: Collection[str] = ISO_CURRENCIES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load all postings in the archives into one typed DataFrame keyed by ``ARCHIVE_RECORD``.

    Writes ``statements``, ``unreadable_members``, ``statement_violations`` and
    ``statement_verdict``. Invalid rows are retained. With ``strict``, any violation or unreadable
    member fails the job.
    """
    load = check_archives(archives, currencies)
    run_with_validation_reports(
        [load],
        output_dir,
        lambda: write_statements(load.rows, output_dir),
        strict=strict,
    )
    return load.rows


def load_entries(
    register_text: DataFrame,
    output_dir: str,
    currencies: Collection[str] = ISO_CURRENCIES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the records read by ``sources.register`` into one typed DataFrame.

    Writes ``register_violations`` and ``register_verdict``. Invalid rows are retained; with
    ``strict``, they fail the job.
    """
    load = check_register(register_text, currencies)
    load.report(output_dir, strict=strict)
    return load.rows


def validate(
    raw_df: DataFrame,
    rules: Rules,
    row_keys: Sequence[str],
    output_dir: str,
    subject: str,
) -> DataFrame:
    """Validate records without loading them, write both reports and return the violations."""
    failures = with_failures(raw_df, rules).select(*row_keys, "failures")
    load = ValidatedLoad(subject, row_keys, *_store_checked_records(failures))
    load.report(output_dir)
    return explode_failures(load.checked, row_keys)


def quarantine_records(
    records: DataFrame, output_dir: str, currencies: Collection[str] = ISO_CURRENCIES
) -> DataFrame:
    """Split feed records into typed ``accepted_records`` and raw ``quarantined_records``.

    Records are deduplicated on ``FEED_RECORD``. Returns a validation summary for each batch.
    """
    deduped_df = records.dropDuplicates(list(FEED_RECORD))
    raw_df = statement_text_from_cells(deduped_df, [*FEED_RECORD, "cells"])
    validated_df = checkpoint_to_storage(
        with_failures(raw_df, statement_rules(currencies))
    )
    is_invalid = F.size("failures") > 0
    valid_df = cast_statements(
        validated_df.filter(~is_invalid).select(*FEED_RECORD, *STATEMENT_FIELDS)
    )
    invalid_df = validated_df.filter(is_invalid).select(
        *FEED_RECORD, "cells", F.col("failures.field_name").alias("failed_fields")
    )
    accepted_df, rejected_df = run_concurrently(
        records.sparkSession,
        lambda: write_parquet(valid_df, output_dir, "accepted_records"),
        lambda: write_parquet(invalid_df, output_dir, "quarantined_records"),
    )
    return (
        accepted_df.select("batch_id")
        .unionByName(rejected_df.select(*FEED_RECORD), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count_if(F.col("record_no").isNull()).alias("n_good"),
            F.count("record_no").alias("n_bad"),
            F.min("record_no").alias("first_bad_record_no"),
        )
        .withColumn("is_clean", F.col("n_bad") == 0)
    )


def _store_checked_records(
    validated_df: DataFrame, *extra_metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Stage validated records in shared storage, collecting validation metrics during the write."""
    observation = Observation()
    staged_df = staged(
        validated_df.observe(observation, *verdict(), *extra_metrics), "checked"
    )
    return staged_df, observation.get


def _raise_or_warn(message: str, *, strict: bool) -> None:
    if strict:
        raise InvalidDataError(message)
    log.warning(message)
