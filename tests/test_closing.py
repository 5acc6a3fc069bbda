"""Tests for closing the books, using manually verifiable examples and full input datasets."""

from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallybridge import cli
from tallybridge.jobs.closing import close_books
from tallybridge.operators import billing, controls, fee_audit, ledger, reports
from tallybridge.operators.reconciliation import ROW_IDS, reconcile
from tallybridge.queries import (
    fees,
    fees_sql,
    reconciliation,
    reconciliation_sql,
    reporting,
    reporting_sql,
)
from tallybridge.schemas import REGISTER_FIELDS, STATEMENT_FIELDS
from tallybridge.sinks.datasets import read_csv
from tallybridge.sources.tariffs import (
    TariffTerms,
    union_tariffs,
    build_provider_tariff,
)
from tests import by_hand
from tests.support import (
    assert_same_rows,
    create_postings_and_entries,
    entry,
    money,
    run_duckdb_sql,
    posting,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
    create_zip,
)

COMPANY = "Best Company"

# Per currency: the monthly price, the minimum deposit and the payout rate.
TARIFF_TERMS = {
    "Green Field": [
        TariffTerms("USD", 100, 200, "0.015"),
        TariffTerms("EUR", 80, 0, "0.013"),
    ],
    "Gold Fix": [
        TariffTerms("USD", 110, 220, "0.016"),
        TariffTerms("EUR", 87, 0, "0.014"),
    ],
    COMPANY: [
        TariffTerms("USD", 250, 500, "0.025"),
        TariffTerms("EUR", 230, 460, "0.022"),
    ],
}

GREEN_PROVIDER_FIELDS = {"provider_name": "Green Field"}
GOLD_PROVIDER_FIELDS = {"provider_name": "Gold Fix", "currency": "EUR"}
POSTINGS = [
    posting(1, "2023-01-05 10:00:00", credit=1000, **GREEN_PROVIDER_FIELDS),
    posting(
        2, "2023-01-05 10:05:00", debit=1000, commission=15, **GREEN_PROVIDER_FIELDS
    ),
    posting(3, "2023-01-06 09:00:00", credit=500, **GREEN_PROVIDER_FIELDS),
    posting(4, "2023-01-06 09:05:00", debit=400, commission=6, **GREEN_PROVIDER_FIELDS),
    posting(
        5, "2023-01-10 12:00:00", credit=100, client_name="Bolt", **GOLD_PROVIDER_FIELDS
    ),
    posting(
        6,
        "2023-01-10 12:05:00",
        debit=100,
        commission=1.4,
        client_name="Bolt",
        **GOLD_PROVIDER_FIELDS,
    ),
    posting(
        7,
        "2023-02-01 08:00:00",
        credit=200,
        commission=2.8,
        client_name="Bolt",
        **GOLD_PROVIDER_FIELDS,
    ),
]
ENTRIES = [
    entry(1, "2023-01-05 10:00:00", 1000, **GREEN_PROVIDER_FIELDS),
    entry(2, "2023-01-06 09:00:00", 500, **GREEN_PROVIDER_FIELDS),
    entry(
        3, "2023-01-10 12:00:00", 100, account_name="Bolt_EUR", **GOLD_PROVIDER_FIELDS
    ),
    entry(
        4, "2023-01-20 15:00:00", 800, 20, operation_type="outcome", provider_name=None
    ),
    entry(
        5, "2023-01-31 23:59:59", 250, operation_type="outcome", provider_name=COMPANY
    ),
]
EXPECTED_TURNOVER = [
    ("2023-01", "EUR", 100, money(88.4), money(11.6)),
    ("2023-01", "USD", 1770, 915, 855),
]

# Fields: month, currency, Gold Fix deposits, Green Field deposits, payouts,
# number of account fees paid, expected income, expected expense.
QUARTER_FIGURES = [
    ("2023-01", "EUR", 154400, 127700, 270700, 3, "288745.40", "274688.70"),
    ("2023-01", "USD", 140100, 122500, 256600, 3, "269765.00", "260889.10"),
    ("2023-02", "EUR", 113400, 138100, 256900, 0, "257151.80", "260449.90"),
    ("2023-02", "USD", 130400, 132800, 257400, 0, "269635.00", "261688.40"),
    ("2023-03", "EUR", 175700, 119200, 291300, 0, "301308.60", "295476.40"),
    ("2023-03", "USD", 153300, 126100, 279200, 0, "286380.00", "283754.30"),
]


@pytest.fixture
def tariffs(spark):
    return union_tariffs(
        *[
            build_provider_tariff(spark, bank, TARIFF_TERMS[bank])
            for bank in TARIFF_TERMS
        ]
    )


@pytest.fixture
def quarter(spark):
    postings, entries, ids = [], [], count()
    for (
        month,
        currency,
        gold_deposits,
        green_deposits,
        payouts,
        n_fees,
        _,
        _,
    ) in QUARTER_FIGURES:
        terms = {
            bank: t
            for bank in TARIFF_TERMS
            for t in TARIFF_TERMS[bank]
            if t.currency == currency
        }
        payout_rates = {bank: Decimal(terms[bank].payout_price) for bank in terms}
        time = f"{month}-15 10:00:00"
        outcome_fields = {"operation_type": "outcome", "currency": currency}
        for bank, amount in (
            ("Gold Fix", gold_deposits),
            ("Green Field", green_deposits),
        ):
            provider_fields = {"provider_name": bank, "currency": currency}
            postings.append(posting(next(ids), time, amount, **provider_fields))
            postings.append(
                posting(
                    next(ids),
                    time,
                    0,
                    amount,
                    amount * payout_rates[bank],
                    **provider_fields,
                )
            )
            entries.append(entry(next(ids), time, amount, **provider_fields))
        fee = payouts * payout_rates[COMPANY]
        monthly_price = terms[COMPANY].price_per_month
        entries.append(
            entry(next(ids), time, payouts, fee, provider_name=None, **outcome_fields)
        )
        for _ in range(n_fees):
            entries.append(
                entry(
                    next(ids),
                    time,
                    monthly_price,
                    provider_name=COMPANY,
                    **outcome_fields,
                )
            )
    return create_postings_and_entries(spark, postings, entries)


def write_example_files(input_dir, delimiter, flagged):
    """Write the example data as raw input files, using the given statement layout."""

    def format_csv(rows, columns, separator):
        cells = [
            ["" if row[column] is None else str(row[column]) for column in columns]
            for row in rows
        ]
        return "".join(separator.join(line) + "\n" for line in [columns, *cells])

    columns, rows = list(STATEMENT_FIELDS), POSTINGS
    if flagged:
        columns = ["payment info", "amount", "Debi/Credit", "commission", *columns[:6]]
        rows = [
            {
                **row,
                "payment info": row["description"],
                "amount": row["credit"] or row["debit"],
                "Debi/Credit": "C" if row["credit"] else "D",
                "commission": f'"{row["commission"]}"'.replace(".", ","),
            }
            for row in rows
        ]
    preamble = "Statement\nBank\nPeriod\nCurrency\n\n"
    members = [
        (f"{i}.csv", preamble + format_csv(rows[i::2], columns, delimiter))
        for i in (0, 1)
    ]
    input_dir.mkdir()
    (input_dir / "statements.zip").write_bytes(create_zip(members))
    (input_dir / "register.csv").write_text(
        "\ufeff" + format_csv(ENTRIES, list(REGISTER_FIELDS), ",")
    )
    return str(input_dir)


def test_sweep_fees_are_attributed_to_credits_and_audited(spark, tariffs):
    reconciled = reconcile(
        *create_postings_and_entries(spark, POSTINGS, ENTRIES), keep_credit=True
    )
    assert_same_rows(
        reconciled.select(*ROW_IDS, "commission_banks", "amount", "credit"),
        [
            (1, 1, 15, 1000, 1000),
            (3, 2, 0, 500, 500),
            (5, 3, money(1.4), 100, 100),
            (7, None, money(2.8), None, 200),
        ],
    )

    def get_ids_with_correct_fees(audit_df):
        return to_sorted_tuples(
            audit_df.where("is_correct_commission").select("posting_id")
        )

    assert get_ids_with_correct_fees(fee_audit.audit_rates(reconciled, tariffs)) == [
        (1,)
    ]
    assert get_ids_with_correct_fees(fee_audit.audit_amounts(reconciled, tariffs)) == [
        (1,),
        (5,),
    ]


def test_overall_coverage_and_rate_discrepancies(spark, tariffs):
    tables = create_postings_and_entries(spark, POSTINGS, ENTRIES)
    assert to_sorted_tuples(controls.check_coverage(*tables, by=())) == [
        (4, 3, 200, False)
    ]
    assert_same_rows(
        fee_audit.summarize_rate_discrepancies(*tables, tariffs, by=()),
        [(4, 1, 3, 0.015, 0.005)],
    )


def test_monthly_base_matches_expected_totals(spark, tariffs):
    assert_same_rows(
        ledger.monthly_base(
            *create_postings_and_entries(spark, POSTINGS, ENTRIES), tariffs, COMPANY
        ),
        [
            ("2023-01", COMPANY, "USD", 0, 0, 250, 0, 0, 0, 0, 250),
            (
                "2023-01",
                "Gold Fix",
                "EUR",
                100,
                0,
                0,
                0,
                money(1.4),
                87,
                money(88.4),
                100,
            ),
            ("2023-01", "Green Field", "USD", 1500, 0, 0, 0, 15, 100, 115, 1500),
            ("2023-01", "nan", "USD", 0, 20, 0, 800, 0, 0, 800, 20),
        ],
    )


def test_only_specified_banks_charge_a_monthly_price(spark, tariffs):
    base = ledger.monthly_base(
        *create_postings_and_entries(spark, POSTINGS, ENTRIES),
        tariffs,
        COMPANY,
        ["Gold Fix"],
    )
    charging_banks = base.where("outcome_service_banks > 0").select("provider_name")
    assert to_sorted_tuples(charging_banks) == [("Gold Fix",)]


def test_full_quarter_reports_match_expected_totals(quarter, tariffs):
    base = ledger.monthly_base(*quarter, tariffs, COMPANY).cache()
    assert base.count() == 20
    expected = [
        (row[0], row[1], money(row[6]), money(row[7])) for row in QUARTER_FIGURES
    ]
    assert_same_rows(
        reports.build_turnover_report(base),
        [(*row, row[2] - row[3]) for row in expected],
    )

    def get_january_eur_amounts(report):
        january_df = report.where("year_month = '2023-01' AND currency = 'EUR'")
        return dict(january_df.select("type", "amount").collect())

    expected_standard = {
        "income_commissions": money("5955.4"),
        "income_operations": 282100,
        "outcome_commissions": money("3821.7"),
        "outcome_operations": 270700,
        "outcome_service_banks": 87,
    }
    assert get_january_eur_amounts(reports.build_breakdown(base)) == expected_standard
    expected_complete = {
        **expected_standard,
        "outcome_service_banks": 167,
        "income_service_customers": 690,
    }
    assert (
        get_january_eur_amounts(reports.build_complete_breakdown(base))
        == expected_complete
    )


def test_detects_unbilled_months_in_quarter(quarter):
    unbilled = billing.unbilled_months(quarter[1], COMPANY, by=())
    assert to_sorted_tuples(unbilled.select("year_month")) == [
        ("2023-02",),
        ("2023-03",),
    ]


def test_heavily_duplicated_rows_are_counted_without_join_explosion(spark, tariffs):
    postings, entries = (
        df.drop(id_column).selectExpr(
            "*", f"explode(sequence(1, 50000)) AS {id_column}"
        )
        for df, id_column in zip(
            create_postings_and_entries(spark, POSTINGS[:1], ENTRIES[:1]), ROW_IDS
        )
    )
    base = ledger.monthly_base(postings, entries, tariffs, COMPANY)
    assert base.first().income_operations == 1000 * 50_000**3


@pytest.mark.parametrize("delimiter", ",;")
@pytest.mark.parametrize("flagged", [False, True])
def test_all_statement_layouts_produce_same_report(
    spark, tariffs, tmp_path, delimiter, flagged
):
    input_dir = write_example_files(tmp_path / "in", delimiter, flagged)
    report = close_books(
        spark, input_dir, str(tmp_path / "out"), tariffs, COMPANY, strict=True
    )
    assert_same_rows(report, EXPECTED_TURNOVER)


def test_close_books_writes_conclusions(spark, tariffs, tmp_path):
    input_dir = write_example_files(tmp_path / "in", ",", flagged=False)
    close_books(spark, input_dir, str(tmp_path / "out"), tariffs, COMPANY)
    assert [
        ",".join(row)
        for row in by_hand.read_csv_dataset(tmp_path / "out" / "conclusions")
    ] == [
        "credits_booked,no,4,1,0,0,2023-02,1 of 4 bank credits are not in the register.",
        "fees_right,no,4,1,1,1,2023-01,1 of 4 bank fees are not as agreed; 1 could not be checked.",
        "months_billed,no,2,1,0,0,2023-01,1 of 2 active months per currency are not billed.",
    ]


def test_large_register_mode_produces_same_report(spark, tariffs, tmp_path):
    io_dirs = write_example_files(tmp_path / "in", ",", flagged=False), str(
        tmp_path / "out"
    )
    report = close_books(
        spark, *io_dirs, tariffs, COMPANY, strict=True, large_register=True
    )
    assert_same_rows(report, EXPECTED_TURNOVER)


def test_rejects_output_dir_inside_input_dir(spark, tariffs, tmp_path):
    with pytest.raises(ValueError, match="outside the input folder"):
        close_books(spark, str(tmp_path), str(tmp_path / "out"), tariffs, COMPANY)


def test_close_books_is_idempotent(spark, data_dir, any_slicing, tmp_path):
    rows = to_sorted_tuples(
        by_hand.parse_archive_rows(read_table_rows(data_dir, "statement_archives"))
    )
    postings = [
        dict(zip(STATEMENT_FIELDS, row[3:]), posting_id=i) for i, row in enumerate(rows)
    ]
    texts = [
        export["csv_text"] for export in read_table_rows(data_dir, "register_files")
    ]
    rows = [
        by_hand.cast_cells(c, REGISTER_FIELDS)
        for t in texts
        for c in by_hand.parse_register_cells(t)
    ]
    entries = [
        dict(zip(REGISTER_FIELDS, row), entry_id=i) for i, row in enumerate(rows)
    ]
    reference_dir = write_tables(
        tmp_path / "loaded",
        bank_postings=postings,
        register_entries=entries,
        tariffs=read_table_rows(data_dir, "tariffs"),
    )

    output_dir = str(tmp_path / "out")
    reporting.close_books(spark, data_dir, output_dir)
    report = reporting.close_books(spark, data_dir, output_dir)

    assert_same_rows(
        report, run_duckdb_sql(reference_dir, reporting_sql.MONTHLY_TURNOVER_REPORT)
    )
    expected_type_report = run_duckdb_sql(
        reference_dir, reporting_sql.MONTHLY_TYPE_REPORT
    ).drop_columns("line_no")
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/type_report"), expected_type_report
    )
    for name, sql in {
        "reconciliation": reconciliation_sql.RECONCILE_REGISTER,
        "fee_audit": fees_sql.AUDIT_COMMISSIONS,
        "monthly_base": reporting_sql.MONTHLY_PROVIDER_BASE,
    }.items():
        expected = run_duckdb_sql(reference_dir, sql)
        expected = expected.select(
            [name for name in expected.column_names if name not in ROW_IDS]
        )
        schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        assert_same_rows(read_csv(spark, output_dir, name, schema), expected)

    standalone_conclusions = reporting.closing_conclusions(
        spark, data_dir, str(tmp_path / "alone")
    )
    assert_same_rows(
        standalone_conclusions,
        run_duckdb_sql(reference_dir, reporting_sql.CLOSING_CHECKLIST),
    )
    written_conclusions = [
        by_hand.read_csv_dataset(tmp_path / run / "conclusions")
        for run in ("out", "alone")
    ]
    assert written_conclusions[0] == written_conclusions[1]


@pytest.mark.parametrize(
    ("query", "name", "n_columns"),
    [
        (reconciliation.reconcile_register, "reconciliation", 13),
        (fees.audit_commissions, "fee_audit", 16),
        (reporting.monthly_provider_base, "monthly_base", 11),
    ],
)
def test_published_csv_overwrites_only_previous_output(
    spark, sample_dir, tangled_dir, tmp_path, query, name, n_columns
):
    (tmp_path / "notes.txt").write_text("keep me")
    query(spark, sample_dir, str(tmp_path))
    expected = query(spark, tangled_dir, str(tmp_path)).drop(*ROW_IDS)
    assert len(expected.columns) == n_columns
    assert_same_rows(read_csv(spark, str(tmp_path), name, expected.schema), expected)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_monthly_base_csv_is_sorted(spark, tangled_dir, tmp_path):
    reporting.monthly_provider_base(spark, tangled_dir, str(tmp_path))
    keys = [row[:3] for row in by_hand.read_csv_dataset(tmp_path / "monthly_base")]
    assert keys == sorted(keys) != []


@pytest.mark.parametrize(
    ("query", "name", "key"),
    [
        (reporting.monthly_turnover_report, "turnover_report", reports.TURNOVER_KEY),
        (reporting.monthly_type_report, "type_report", reports.BREAKDOWN_KEY),
    ],
)
def test_reports_are_written_sorted_by_key(
    spark, sample_dir, tmp_path, query, name, key
):
    query(spark, sample_dir, str(tmp_path))
    parts = [
        pq.read_table(part) for part in sorted((tmp_path / name).glob("*.parquet"))
    ]
    keys = [
        [row[column] for column in key] for part in parts for row in part.to_pylist()
    ]
    assert keys == sorted(keys) != []


def test_cli_subcommands(spark, tangled_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    lines = [
        ",".join(map(str, [bank, *terms]))
        for bank in TARIFF_TERMS
        for terms in TARIFF_TERMS[bank]
    ]
    (tmp_path / "tariffs.csv").write_text(
        "\n".join([",".join(["bank", *TariffTerms._fields]), *lines])
    )
    common_args = ["--output", str(tmp_path / "out"), "--company", COMPANY]
    input_dir = write_example_files(tmp_path / "in", ";", flagged=True)

    cli.main(
        [
            "close-books",
            "--input",
            input_dir,
            "--tariffs",
            f"{tmp_path}/tariffs.csv",
            *common_args,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/turnover_report"), EXPECTED_TURNOVER
    )
    cli.main(["query", "top_clients", "--data", tangled_dir, *common_args])
    assert spark.read.parquet(f"{tmp_path}/out/top_clients").count() > 0
    cli.main(["list"])
    assert "Name the ten largest depositors" in capsys.readouterr().out
