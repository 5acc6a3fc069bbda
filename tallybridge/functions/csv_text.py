"""Parse CSV text whose delimiter and header vary by row.

Spark's CSV reader takes one delimiter and one schema per scan, so files from different banks are
parsed with regular expressions instead. A field that starts with a double quote may contain
delimiters, doubled quotes and line breaks. Other quotes and backslashes are treated as literals.
A record ends at LF, CRLF or the end of the text, which also closes an unterminated quote.

Quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In these templates <d> is a placeholder for the delimiter.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_FIELD = rf"{_QUOTED_PART}(?:[^<d>\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD}(?:<d>{_FIELD})*+"
_UNQUOTED_LINE = r'[^"\r\n]*+'
_RECORD_END = r"(?:\r?\n|\z)"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*+)'


def _build_pattern(template: str, delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit("<d>"), _escape_delimiter(delimiter))


def _escape_delimiter(delimiter: Column) -> Column:
    return F.concat(F.lit("\\"), delimiter)


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
    ).cast("long")


def guess_delimiter(text: Column) -> Column:
    """Return a comma if the whole text has more commas than semicolons, otherwise a semicolon."""
    return F.when(
        count_occurrences(text, ",") > count_occurrences(text, ";"), ","
    ).otherwise(";")


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text into records, preserving quotes. Blank lines become empty strings."""
    template = rf"(?!\z)({_UNQUOTED_LINE}|{_RECORD}){_RECORD_END}"
    return F.regexp_extract_all(text, _build_pattern(template, delimiter), 1)


def record_after(text: Column, delimiter: Column, offset: int) -> Column:
    """Skip ``offset`` records and return the next one; empty if it is blank or missing."""
    template = rf"\A(?:{_RECORD}\r?\n){{{offset}}}+({_RECORD})"
    return F.call_function(
        "regexp_extract", text, _build_pattern(template, delimiter), F.lit(1)
    )


def ends_inside_quotes(line: Column, delimiter: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return F.regexp_like(
        line, _build_pattern(rf'\A(?:{_FIELD}<d>)*+"{_INSIDE_QUOTES}\z', delimiter)
    )


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    fields = F.regexp_extract_all(
        F.concat(delimiter, record),
        _build_pattern(rf"<d>({_QUOTED_PART}[^<d>]*+)", delimiter),
        1,
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, _escape_delimiter(delimiter))
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    trailing = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, trailing)).otherwise(field)
