"""Generate small edge-case tables. All names, amounts and corrupted text are synthetic.

Values are drawn from short lists to produce key collisions, timestamp ties and boundary values.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from tallybridge.queries.defaults import COMPANY
from tallybridge.schemas import REGISTER_FIELDS
from tests.support import entry, money, posting, create_zip

MISSPELLED_CLIENTS = ["acme ", "Acne"]
CLIENTS = ["Acme"] * 20 + [
    "Acme_north",
    *MISSPELLED_CLIENTS,
    "Bolt",
    "Zoé",
    "Zoe\u0301",
    "𝔛y",
    "",
    None,
]
BANKS = ["North Bank"] * 16 + [
    "South Bank",
    "South Bank",
    "Untariffed",
    "nan",
    COMPANY,
    "",
    None,
]
CURRENCIES = ["USD"] * 16 + ["EUR", "EUR", "usd", None]
AMOUNTS = (
    [100] * 6
    + [50] * 4
    + [25, 75, 75, 150, "0.000001", "12345678901.234567", 0, -100, None]
)
FEES = [0, 0, "1.4", "1.4", "1.405", "1.405001", "0.7", "-0.005", "0.125", None]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0.5,
    1,
    450,
    900,
    900.5,
    1800,
    3600,
    3600.5,
    4500,
    7200,
    172_800,
    172_801,
]
TEXTS = [
    "invoice 1234",
    "invoice 1234",
    'order 56789, "urgent"\r\n',
    " ",
    "",
    "NA",
    None,
]

# These cover a leap day, month ends, and the Europe/Berlin DST gap.
BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 31, 1, 45),
    datetime(2024, 3, 31, 1, 45),
    datetime(2025, 2, 28, 23, 45),
    datetime(2025, 5, 31, 23, 45),
]
LOAD_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 4, 2, 5),
    datetime(2025, 3, 1),
    datetime(2025, 5, 31, 23, 59, 59),
    datetime(2025, 6, 1),
    datetime(2025, 7, 9),
]

NUMBER_TEXTS = ["10", "0", "12.5"] * 4 + [
    *(
        "1,5",
        "-5",
        "+.5",
        "5.",
        " 7 ",
        "1e3",
        "1E-7",
        "0.0000005",
        "99999999999999.5",
        "1e14",
    ),
    *("", "nan", "inf", "1_000", "1 000", "€5", "1,000.5", "0x10", "1d", "5\n"),
]
TIME_TEXTS = ["2025-07-01 10:00:00", "2025-08-01 10:00:00"] * 5 + [
    *(
        "2025-7-1 1:2:3",
        "2025-03-30 02:30:00",
        "2025-02-30 00:00:00",
        "2025-07-01 24:00:00",
    ),
    *(
        "2025-07-01",
        "2025-07-01T10:00:00",
        "2025-07-01 10:00:00.5",
        " 2025-07-01 10:00:00",
        "",
    ),
]
CELL_TEXTS = {
    "account_name": ["Acme_USD"] * 6 + ["abc", ""],
    "datetime": TIME_TEXTS,
    "transaction_id": ["00123", "t1", "t2", "t3", "NA", ""],
    "provider_name": ["North Bank"] * 6 + [COMPANY, "South, Bank", ""],
    "client_name": ["Acme"] * 6 + ['Acme "A"', ""],
    "currency": ["USD"] * 6 + ["EUR", "usd", "USD ", "ZZZ", ""],
    "operation_type": ["income"] * 4 + ["outcome", "outcome", "Income", ""],
    "Debi/Credit": ["C", "C", "D", "D", "d", "X", ""],
    **dict.fromkeys(
        ["commission", "amount", "debit", "credit", "provider_id"], NUMBER_TEXTS
    ),
}
FREE_TEXTS = [
    "paid",
    "a;b,c",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "dir\\",
    " pad ",
    "счёт",
    "",
]
COMMON_COLUMNS = (
    "account_name datetime transaction_id provider_name client_name currency".split()
)
LAYOUTS = [
    ["commission", "debit", "credit", "description"],
    ["commission", "Debi/Credit", "amount", "payment info"],
    ["commission", "Debi/Credit", "amount", "credit", "payment info", "description"],
    ["commission", "debit", "credit", "description", "description", "value_date"],
    ["Commission", "amount"],
]


def generate_edge_case_tables(seed):
    """Generate rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    postings = _generate_postings(rng)
    entries = _generate_entries(rng)
    return {
        "bank_postings": postings,
        "register_entries": entries,
        "match_reviews": _generate_reviews(rng, postings, entries),
        "statement_files": _generate_statement_files(rng),
        "statement_archives": _generate_archives(rng),
        "statement_records": _generate_feed(rng),
        "register_files": _generate_exports(rng),
        "tariffs": [
            _make_tariff("North Bank", "USD", 100, 75, "0.014", 0),
            _make_tariff("North Bank", "EUR", 80, 0, "0.01235", "0.001"),
            _make_tariff("South Bank", "USD", 110, 100, "0.014", 0),
            _make_tariff(COMPANY, "USD", 50, 500, "0.014", 0),
        ],
        "currency_codes": [{"code": "EUR"}, {"code": "USD"}],
        "payout_orders": _generate_payouts(rng),
    }


def _make_tariff(bank, currency, *prices):
    price_columns = ("price_per_month", "min_deposit", "payout_price", "payin_price")
    return {
        "bank": bank,
        "currency": currency,
        **dict(zip(price_columns, map(money, prices))),
    }


def _generate_timestamp(rng):
    if rng.random() < 0.04:
        return None
    jitter = rng.choice([0, 0, 300 * rng.randrange(-40, 40)])
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS) + jitter
    )


def _generate_shared_fields(rng):
    return {
        "transaction_id": rng.choice(
            [f"t{rng.randrange(200)}"] * 8 + ["hot", "", None]
        ),
        "provider_name": rng.choice(BANKS),
        "currency": rng.choice(CURRENCIES),
    }


def _add_duplicates(rng, rows, hot_key_row, id_column):
    """Add duplicates, including many of ``hot_key_row``, and assign random IDs and load times."""
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [hot_key_row] * 140
    ids = rng.sample(range(-50, 5_000), len(rows))
    return [
        {**row, id_column: i, "loaded_at": rng.choice(LOAD_TIMESTAMPS)}
        for row, i in zip(rows, ids)
    ]


def _generate_postings(rng):
    rows = []
    for _ in range(350):
        amount = rng.choice(AMOUNTS)
        opposite_amount = rng.choice([0, 0, 0, 100, None])
        credit, debit = (
            (amount, opposite_amount)
            if rng.random() < 0.65
            else (opposite_amount, amount)
        )
        overrides = {
            "client_name": rng.choice(CLIENTS),
            "description": rng.choice(TEXTS),
        }
        time = _generate_timestamp(rng)
        fee = rng.choice(FEES)
        rows.append(
            posting(
                0, time, credit, debit, fee, **overrides, **_generate_shared_fields(rng)
            )
        )
    hot_key_row = posting(0, BASE_TIMESTAMPS[1], credit=150, commission="2.1")
    rows.append(posting(0, BASE_TIMESTAMPS[2], credit=75))
    return _add_duplicates(rng, rows, hot_key_row, "posting_id")


def _generate_entries(rng):
    rows = []
    for _ in range(350):
        client = rng.choice(CLIENTS)
        overrides = {
            "account_name": (
                None if client is None else rng.choice([f"{client}_USD"] * 20 + ["ab"])
            ),
            "operation_type": rng.choice(
                ["income"] * 8 + ["outcome"] * 3 + ["Income", None]
            ),
            "commentary": rng.choice(TEXTS),
        }
        amount = rng.choice(AMOUNTS)
        fee = rng.choice(FEES)
        rows.append(
            entry(
                0,
                _generate_timestamp(rng),
                amount,
                fee,
                **overrides,
                **_generate_shared_fields(rng),
            )
        )
    hot_key_row = entry(0, BASE_TIMESTAMPS[2], amount=75)
    rows.append(entry(0, BASE_TIMESTAMPS[1], amount=150, transaction_id="t0"))
    return _add_duplicates(rng, rows, hot_key_row, "entry_id")


def _generate_payouts(rng):
    rows = []
    for _ in range(350):
        time = _generate_timestamp(rng)
        payout_time = time and time + timedelta(hours=rng.choice([0, 0, 72, 144]))
        overrides = {
            **_generate_shared_fields(rng),
            "account_name": rng.choice(["Acme_USD"] * 8 + ["Bolt_USD", "", None]),
            "operation_type": rng.choice(["outcome"] * 8 + ["income", None]),
        }
        rows.append(entry(0, payout_time, rng.choice(AMOUNTS), **overrides))
    return _add_duplicates(rng, rows, rows[0], "payout_id")


def _generate_reviews(rng, postings, entries):
    return [
        {
            "review_id": review_id,
            "posting_id": rng.choice([rng.choice(postings[:20])["posting_id"], 99_999]),
            "entry_id": rng.choice([rng.choice(entries[:20])["entry_id"], 99_999]),
            "raised_at": rng.choice(LOAD_TIMESTAMPS),
            "is_same": rng.choice([True, False, None]),
        }
        for review_id in range(80)
    ]


def _generate_cells(rng, header):
    return [rng.choice(CELL_TEXTS.get(name, FREE_TEXTS)) for name in header]


def _generate_statement_header(rng):
    header = COMMON_COLUMNS + rng.choice(LAYOUTS)
    return rng.sample(header, len(header))


def _generate_csv_text(rng, preamble, header, delimiter):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=delimiter, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerows([*preamble, header])
    for _ in range(rng.randrange(25)):
        cells = _generate_cells(rng, header)
        writer.writerow(
            rng.choice([cells] * 9 + [cells[:4], [*cells, "surplus"], [], [""]])
        )
    return buffer.getvalue() + rng.choice(
        ["", "", "End of file", 'x"y', '"left open\n']
    )


def _generate_statement_text(rng):
    preamble = rng.choices(
        [["Statement"], ["Bank", "North\nBank"], ["\ufeffStart"], []], k=5
    )
    return _generate_csv_text(
        rng, preamble, _generate_statement_header(rng), rng.choice(",;")
    )


def _generate_file_rows(rng, id_column, name_column, content_column, contents):
    contents = [*contents, *rng.choices(contents, k=4)]
    return [
        {
            id_column: i,
            name_column: rng.choice("ab"),
            "received_at": rng.choice(LOAD_TIMESTAMPS),
            content_column: content,
        }
        for i, content in enumerate(contents)
    ]


def _generate_statement_files(rng):
    texts = [_generate_statement_text(rng) for _ in range(30)] + [
        "",
        "",
        "a\nb\n",
        "1\n2\n3\n4\n5\nh;i",
    ]
    files = _generate_file_rows(rng, "file_id", "file_name", "csv_text", texts)
    return [{**file, "sender": rng.choice(BANKS)} for file in files]


def _generate_archives(rng):
    extra_members = [
        ("old/", ""),
        ("empty.csv", ""),
        ("latin.csv", b"caf\xe9"),
        ("notice.txt", "Hello"),
    ]
    archives = [
        create_zip(
            [
                *rng.sample(extra_members, 2),
                *[(f"é{i}.csv", _generate_statement_text(rng)) for i in range(3)],
            ]
        )
        for _ in range(8)
    ]
    valid_zip = create_zip(
        [("good.csv", _generate_statement_text(rng)), ("bad.csv", "x" * 999)]
    )
    bad_checksum_zip = valid_zip.replace(b"bad.csv\xab", b"bad.csv\xa3")
    invalid_archives = [
        b"",
        b"timed out",
        archives[0][:-30],
        create_zip([]),
        bad_checksum_zip,
    ]
    return _generate_file_rows(
        rng, "archive_id", "archive_name", "zip_bytes", archives + invalid_archives
    )


def _generate_feed(rng):
    rows = []
    for batch_id in range(12):
        header = list(dict.fromkeys(_generate_statement_header(rng)))
        for record_no in range(1, rng.randrange(2, 30)):
            cells = [
                rng.choice([cell] * 40 + [None])
                for cell in _generate_cells(rng, header)
            ]
            rows.append(
                {
                    "batch_id": batch_id,
                    "record_no": record_no,
                    "cells": dict(zip(header, cells)),
                }
            )
    return rows + rng.choices(rows, k=20)


def _generate_exports(rng):
    standard_header = list(REGISTER_FIELDS)
    headers = [standard_header] * 8 + [
        standard_header[::-1],
        standard_header[1:],
        [*standard_header, "amount"],
    ]
    texts = [_generate_csv_text(rng, [], header, ",") for header in headers] + [
        "",
        ",".join(standard_header),
    ]
    return _generate_file_rows(rng, "export_id", "file_name", "csv_text", texts)
