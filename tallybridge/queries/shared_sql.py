"""Expressions and CTEs shared by the plain SQL queries (DuckDB dialect)."""

from tallybridge.queries.defaults import COMPANY

IS_OWN = f"provider_name IS NOT DISTINCT FROM '{COMPANY}'"
IS_INCOME = "operation_type = 'income'"
IS_OUTCOME = "operation_type = 'outcome'"
IS_PAYOUT = f"{IS_OUTCOME} AND NOT ({IS_OWN})"
MONTH = "strftime(datetime, '%Y-%m')"

# Join conditions between credits (alias c) and entries (alias e).
SAME_ACCOUNT = """
    c.client_name = e.client_name AND c.provider_name = e.provider_name AND c.currency = e.currency
"""
SAME_PAYMENT = f"{SAME_ACCOUNT} AND c.credit = e.amount"
MATCHES = f"{SAME_PAYMENT} AND c.datetime = e.datetime"
LAG = "(epoch_us(e.datetime) - epoch_us(c.datetime))"


def total(expr: str, condition: str = "true") -> str:
    """Build a filtered SUM expression that returns 0 instead of NULL."""
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)::DECIMAL(38, 6)"


def build_books_ctes(condition: str = "true") -> str:
    """Build the shared CTEs over postings and entries filtered by ``condition``."""
    return f"""
    entries AS (
        SELECT *, left(account_name, greatest(length(account_name) - 4, 0)) AS client_name
        FROM register_entries WHERE {condition}
    ),
    labelled AS (SELECT * REPLACE (coalesce(provider_name, 'nan') AS provider_name) FROM entries),
    successors AS (
        SELECT *, CASE WHEN client_name || provider_name || currency IS NOT NULL THEN
            lead(struct_pack(posting_id, datetime, debit, commission)) OVER (
                PARTITION BY client_name, provider_name, currency
                ORDER BY datetime NULLS LAST, posting_id
            ) END AS successor
        FROM bank_postings WHERE {condition}
    ),
    postings AS (
        SELECT *, coalesce(credit = successor.debit, false) AS fee_moved,
            if(fee_moved, successor.commission, commission) AS fee,
            if(fee_moved, successor.posting_id, posting_id) AS fee_posting_id
        FROM successors
    ),
    credits AS (SELECT * FROM postings WHERE credit > 0),
    open_credits AS (SELECT * FROM credits c ANTI JOIN entries e ON {MATCHES}),
    open_entries AS (SELECT * FROM entries e ANTI JOIN credits c ON {MATCHES} WHERE {IS_INCOME}),
    reconciliation AS (
        SELECT posting_id, entry_id, c.account_name AS account_name_banks, c.datetime,
            c.transaction_id AS transaction_id_banks, c.provider_name, c.client_name, c.currency,
            fee AS commission_banks, description, e.transaction_id AS transaction_id_register,
            provider_id, operation_type, amount,
            e.transaction_id IS NOT NULL AS is_present_in_register
        FROM credits c LEFT JOIN labelled e ON {MATCHES}
    ),
    terms AS (SELECT * RENAME (bank AS provider_name) FROM tariffs)
    """


BOOKS_CTES = build_books_ctes()
