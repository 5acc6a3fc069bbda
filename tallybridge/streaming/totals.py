"""Streaming jobs that maintain tables of daily totals.

Totals are kept in Spark's state store, and each micro-batch upserts those that changed. Writing
absolute values instead of increments avoids double counting when a batch is replayed on restart.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from tallybridge.functions.times import day_of, year_month
from tallybridge.operators.reports import daily_turnover
from tallybridge.operators.validation import count_failures, register_rules
from tallybridge.schemas import TEXT, schema_of
from tallybridge.sinks.standing import PartitionedTable
from tallybridge.sources.register import register_text_from_files
from tallybridge.streaming.running import AVAILABLE_NOW, Trigger, small_state, start

DAILY_FAILURES_SCHEMA = schema_of(
    received_date=DateType(), field_name=TEXT, n_checked=LongType(), n_failed=LongType()
)


def start_register_validation(
    exports: DataFrame,
    currencies: Collection[str],
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``daily_failures``: counts of checked and failed records per day and field."""
    dated_exports = exports.withColumn("received_date", day_of("received_at"))
    register_text = register_text_from_files(
        dated_exports, ["export_id", "received_date"]
    )
    totals = count_failures(
        register_text, register_rules(currencies), ["received_date"]
    )
    return _start_upsert_stream(
        totals, ["received_date", "field_name"], output_dir, "daily_failures", trigger
    )


def start_daily_turnover(
    entries: DataFrame, company: str, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``daily_turnover`` from incoming entries, including arbitrarily late ones."""
    totals = daily_turnover(entries, company)
    return _start_upsert_stream(
        totals, ["booking_date", "currency"], output_dir, "daily_turnover", trigger
    )


def _start_upsert_stream(
    totals: DataFrame, keys: Sequence[str], output_dir: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Upsert changed totals into a table partitioned by the month of the first key, a date."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table = PartitionedTable(
            batch.sparkSession, output_dir, name, batch.schema, "month"
        )
        table.upsert(batch, keys)

    writer = totals.withColumn("month", year_month(keys[0])).writeStream.outputMode(
        "update"
    )
    with small_state(totals.sparkSession):
        return start(writer.foreachBatch(upsert_batch), output_dir, name, trigger)
