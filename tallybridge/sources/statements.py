"""Normalize bank statements with different delimiters and layouts to one ten-column schema.

Fields are read as strings and cast afterwards, so that validation can report the raw values the
bank sent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.functions.amounts import normalize_decimal_separator
from tallybridge.functions.csv_text import guess_delimiter, count_occurrences
from tallybridge.schemas import STATEMENT_FIELDS
from tallybridge.sources.casting import cast_fields
from tallybridge.sources.records import (
    explode_blocks,
    extract_named_cells,
    split_record_blocks,
    with_header,
)

PREAMBLE_RECORDS = 5

# Non-standard header names used by some layouts, spelt exactly as in the banks' files.
DIRECTION_FLAG = "Debi/Credit"
FLAGGED_AMOUNT = "amount"
PAYMENT_INFO = "payment info"

_KNOWN_NAMES = (*STATEMENT_FIELDS, DIRECTION_FLAG, FLAGGED_AMOUNT, PAYMENT_INFO)


def statement_dialects(files: DataFrame, preamble: int = PREAMBLE_RECORDS) -> DataFrame:
    """Replace each file's ``csv_text`` with its detected delimiter, header names and layout."""
    text = F.col("csv_text")
    layout = F.when(
        _header_contains("debit") & _header_contains("credit"), "columns"
    ).when(_header_contains(DIRECTION_FLAG) & _header_contains(FLAGGED_AMOUNT), "flag")
    description_col = F.when(_header_contains(PAYMENT_INFO), PAYMENT_INFO).when(
        _header_contains("description"), "description"
    )
    return with_header(files, guess_delimiter(text), preamble).select(
        *files.drop("csv_text").columns,
        count_occurrences(text, ",").alias("n_commas"),
        count_occurrences(text, ";").alias("n_semicolons"),
        F.col("delimiter").alias("field_delimiter"),
        F.col("header").alias("header_names"),
        layout.otherwise("unknown").alias("direction_layout"),
        description_col.alias("description_column"),
    )


def raw_statement_records(
    files: DataFrame,
    keys: Sequence[str],
    delimiter: str | None = None,
    preamble: int = PREAMBLE_RECORDS,
) -> DataFrame:
    """Parse records of any layout into equal-length ``field_names`` and ``field_values`` arrays.

    Missing cells are padded with nulls and extra cells are dropped.
    """
    n_columns = F.size("header")
    padding = F.array_repeat(F.lit(None).cast("string"), n_columns - F.size("cells"))
    return explode_blocks(_read_record_blocks(files, keys, delimiter, preamble)).select(
        *keys,
        "record_no",
        F.col("header").alias("field_names"),
        F.slice(F.concat("cells", padding), 1, n_columns).alias("field_values"),
    )


def statement_text_from_files(
    files: DataFrame,
    keys: Sequence[str],
    delimiter: str | None = None,
    preamble: int = PREAMBLE_RECORDS,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Parse ``csv_text`` into ``keys``, ``record_no`` and the ten statement fields as strings.

    ``delimiter`` may be a punctuation character or a tab; if omitted, it is inferred per file.
    With ``keep_empty``, a file without records produces one row with all non-key columns null.
    """
    blocks = _read_record_blocks(files, keys, delimiter, preamble)
    records = extract_named_cells(
        blocks, _KNOWN_NAMES, last_wins=True, keep_empty=keep_empty
    )
    return records.select(*keys, "record_no", *_extract_standard_fields())


def statement_text_from_cells(
    records: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` and the ten statement fields from a ``cells`` map, as strings."""
    return records.withColumn("header", F.map_keys("cells")).select(
        *passthrough_cols, *_extract_standard_fields()
    )


def cast_statements(statement_text: DataFrame) -> DataFrame:
    """Cast the statement fields. Malformed values become null; no rows are dropped."""
    return cast_fields(statement_text, STATEMENT_FIELDS)


def _read_record_blocks(
    files: DataFrame, keys: Sequence[str], delimiter: str | None, preamble: int
) -> DataFrame:
    if delimiter is None:
        return split_record_blocks(
            files, keys, guess_delimiter(F.col("csv_text")), preamble
        )
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in '"\r\n':
        raise ValueError(f"{delimiter!r} cannot delimit CSV fields")
    return split_record_blocks(files, keys, F.lit(delimiter), preamble)


def _header_contains(name: str) -> Column:
    return F.array_contains("header", name)


def _extract_standard_fields() -> list[Column]:
    """Extract the ten fields from ``cells``. Fallbacks apply to absent columns, not empty values."""
    cells = F.col("cells")

    def resolve_amount(name: str, flag: str, opposite_flag: str) -> Column:
        return (
            F.when(_header_contains(name), cells[name])
            .when(cells[DIRECTION_FLAG] == flag, cells[FLAGGED_AMOUNT])
            .when(cells[DIRECTION_FLAG] == opposite_flag, "0")
        )

    description = F.when(_header_contains(PAYMENT_INFO), cells[PAYMENT_INFO]).otherwise(
        cells["description"]
    )
    derived_cols = {
        "credit": resolve_amount("credit", "C", "D"),
        "debit": resolve_amount("debit", "D", "C"),
        "commission": normalize_decimal_separator(cells["commission"]),
        "description": description,
    }
    return [
        derived_cols.get(name, cells[name]).alias(name) for name in STATEMENT_FIELDS
    ]
