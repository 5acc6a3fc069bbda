"""Row-by-row reference parsers built on the standard library, used to verify Spark's results."""

import csv
import io
import math
import zipfile
import zlib
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import zip_longest

from tallybridge.schemas import MONEY, REGISTER_FIELDS, STATEMENT_FIELDS, TIME


def parse_number(text):
    if text is None or set(text) - set("0123456789+-.eE "):
        return None
    try:
        magnitude = abs(float(text))
    except ValueError:
        return None
    return Decimal(text) if 0 < magnitude < math.inf else Decimal(magnitude)


def is_money(text):
    return parse_number(text) is not None and parse_number(text).copy_abs() < 10**14


def money(text):
    if not is_money(text):
        return None
    rounded = parse_number(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**14 else None


def time(text):
    if text is None or set(text) - set("0123456789-: ") or text.count(" ") != 1:
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_csv_records(text, delimiter):
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))


def read_csv_dataset(directory):
    """Return the records of a CSV dataset in storage order."""
    parts = sorted(directory.glob("*.csv"))
    return [
        row
        for part in parts
        for row in parse_csv_records(part.read_bytes().decode(), ",")[1:]
    ]


def detect_statement_delimiter(text):
    return "," if text.count(",") > text.count(";") else ";"


def split_statement(text):
    """Return the header (empty if missing) and the records, padded or truncated to its width."""
    header, *body = parse_csv_records(text, detect_statement_delimiter(text))[5:] or [
        []
    ]
    return header, [
        (cells + [None] * len(header))[: len(header)] for cells in body if cells
    ]


def cast_cells(cells, fields):
    parsers = {MONEY: money, TIME: time}
    return [
        parsers.get(dtype, lambda v: v)(cells.get(name))
        for name, dtype in fields.items()
    ]


def parse_statement_cells(text):
    header, body = split_statement(text)
    for values in body:
        cells = dict(zip(header, values))
        sides = {"C": ("credit", "debit"), "D": ("debit", "credit")}.get(
            cells.get("Debi/Credit")
        )
        cells = {**dict(zip(sides or (), (cells.get("amount"), "0"))), **cells}
        cells["description"] = cells.get("payment info", cells.get("description"))
        cells["commission"] = cells.get("commission") and cells["commission"].replace(
            ",", "."
        )
        yield {name: cells.get(name) for name in STATEMENT_FIELDS}


def parse_statement_rows(text):
    """Yield the record number and ten typed fields of each record."""
    for record_no, cells in enumerate(parse_statement_cells(text), start=1):
        yield record_no, *cast_cells(cells, STATEMENT_FIELDS)


def validate_statement_cells(cells, currencies):
    """Return a validity flag for each field."""
    return {
        **{name: value is not None for name, value in cells.items()},
        **{name: bool(cells[name]) for name in ("account_name", "transaction_id")},
        **{name: is_money(cells[name]) for name in ("credit", "debit", "commission")},
        "datetime": time(cells["datetime"]) is not None,
        "currency": cells["currency"] in currencies,
    }


def parse_register_cells(text):
    header, *body = parse_csv_records(text, ",") or [[]]
    for values in filter(None, body):
        cells = dict(reversed(list(zip_longest(header, values))))
        yield {name: cells.get(name) or None for name in REGISTER_FIELDS}


def validate_register_cells(cells, currencies):
    """Return a validity flag for each field that has a validation rule."""
    return {
        **{
            name: bool(cells[name])
            for name in ("account_name", "transaction_id", "commentary")
        },
        **{
            name: not cells[name] or is_money(cells[name])
            for name in ("amount", "commission")
        },
        "provider_id": not cells["provider_id"]
        or parse_number(cells["provider_id"]) is not None,
        "datetime": time(cells["datetime"]) is not None,
        "currency": cells["currency"] in currencies,
        "operation_type": cells["operation_type"] in ("income", "outcome"),
    }


def extract_zip_members(zip_bytes):
    """Return each member's number, name and bytes, or [] if any part of the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
            members = enumerate(archive.infolist(), start=1)
            return [(i, info.filename, archive.read(info)) for i, info in members]
    except (zipfile.BadZipFile, zlib.error):
        return []


def try_decode_utf8(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


def parse_archive_rows(archives):
    """Return the archive id, member number, record number and ten typed fields of each posting."""
    return [
        (archive["archive_id"], member_no, *row)
        for archive in archives
        for member_no, _, content in extract_zip_members(archive["zip_bytes"])
        for row in parse_statement_rows(try_decode_utf8(content) or "")
    ]
