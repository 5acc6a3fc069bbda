"""Split CSV files of any size into chunks at record boundaries.

Spark splits a file across tasks at line breaks, but a line break may fall inside a quoted field.
Each line affects the quote state in one of three ways: it resets the state to a fixed value,
preserves it, or toggles it. The state after any line therefore follows from the last reset and the
number of toggles since, both of which can be computed as running aggregates.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from tallybridge.functions.csv_text import ends_inside_quotes
from tallybridge.plans.joins import lookup_join
from tallybridge.plans.sequences import (
    group_aggregate,
    group_count,
    previous_non_null,
    running_count,
    build_sequences,
)
from tallybridge.plans.storage import staged

_CHUNK_RECORDS = 2_000
_BYTE_ORDER_MARK_SIZE = 3


def read_csv_chunks(
    reader: DataFrameReader, input_dir: str, delimiter: str
) -> DataFrame:
    """Read CSV files in chunks, returning ``path``, ``records_before`` and ``csv_text``.

    Files must start with a header. Each chunk holds that header followed by non-blank records.
    """
    lines = reader.text(input_dir, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    numbered_lines = _with_record_numbers(staged(lines, "lines"), delimiter)
    records_before = F.floor((F.col("record_no") - 1) / _CHUNK_RECORDS) * _CHUNK_RECORDS
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    chunks = staged(
        numbered_lines.groupBy("path", records_before.alias("records_before")).agg(
            F.array_join(sorted_lines["line"], "").alias("csv_text")
        ),
        "chunks",
    )
    headers = chunks.filter("records_before < 0").select(
        "path", F.col("csv_text").alias("header")
    )
    bodies = lookup_join(
        chunks.filter("records_before >= 0"), headers, ["path"], row_id="records_before"
    )
    return bodies.select(
        "path", "records_before", F.concat("header", "csv_text").alias("csv_text")
    )


def _with_record_numbers(lines: DataFrame, delimiter: str) -> DataFrame:
    """Add ``record_no`` (0 for the header), drop blank records and restore line terminators."""
    line, line_no = F.col("line"), F.col("line_no")
    lines = lines.withColumns(
        {
            "from_outside": ends_inside_quotes(line, F.lit(delimiter)),
            "from_inside": ends_inside_quotes(
                F.concat(F.lit('"'), line), F.lit(delimiter)
            ),
        }
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    is_toggle = from_outside & ~from_inside
    n_toggles = F.col("n_flips")
    reset_state = F.when(
        from_outside == from_inside, from_outside.cast("int") + n_toggles
    )
    starts_unquoted = (
        F.nvl("decided", F.lit(0)) + n_toggles - is_toggle.cast("int")
    ) % 2 == 0
    is_blank = starts_unquoted & line.isin("", "\r") & (line_no > 1)
    scanned = (
        build_sequences(lines, ["path"], ["file_block_start", "read_order"])
        .scan(
            line_no=running_count(),
            n_flips=running_count(is_toggle),
            n_lines=group_count(),
            n_bytes=group_aggregate(F.sum, F.octet_length(line) + 1),
        )
        .scan(decided=previous_non_null(reset_state))
        .scan(record_no=running_count(starts_unquoted & ~is_blank & (line_no > 1)))
    )
    has_trailing_newline = (F.col("file_size") - F.col("n_bytes")).isin(
        0, _BYTE_ORDER_MARK_SIZE
    )
    terminator = F.when(
        (line_no < F.col("n_lines")) | has_trailing_newline, "\n"
    ).otherwise("")
    return scanned.rows.filter(~is_blank).withColumn("line", F.concat(line, terminator))
