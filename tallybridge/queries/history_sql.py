"""Reference SQL for the queries on duplicate and late-arriving records."""

from tallybridge.queries.defaults import LATEST_LOAD
from tallybridge.queries.reporting_sql import BASE_OF_BOOKS, MONTHLY_PROVIDER_BASE
from tallybridge.queries.shared_sql import build_books_ctes

_COMPARED_COLUMNS = "account_name, client_name, commission, credit, currency, datetime, debit, description"
_DIFFERING_COLUMNS = " || ".join(
    f"if(count(DISTINCT [{name}]) > 1, ['{name}'], [])"
    for name in _COMPARED_COLUMNS.split(", ")
)

DUPLICATE_POSTINGS = f"""
SELECT provider_name, transaction_id, count(*) AS n_postings,
    count(DISTINCT ({_COMPARED_COLUMNS})) AS n_versions, min(posting_id) AS first_posting_id,
    {_DIFFERING_COLUMNS} AS differing_fields
FROM bank_postings WHERE provider_name IS NOT NULL AND transaction_id <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
"""

REGISTER_VERSION_HISTORY = """
WITH starts AS (
    SELECT *, struct_pack(
        account_name, datetime, provider_id, provider_name, operation_type, currency, amount,
        commission, commentary
    ) AS content
    FROM register_entries WHERE transaction_id IS NOT NULL
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY transaction_id ORDER BY loaded_at, entry_id)
)
SELECT transaction_id, (row_number() OVER versions)::INT AS version_no, entry_id, amount,
    loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM starts WINDOW versions AS (PARTITION BY transaction_id ORDER BY loaded_at, entry_id)
"""

UPSERT_BANK_POSTINGS = """
SELECT provider_name, transaction_id, posting_id, account_name, datetime, client_name, currency,
    credit, debit, commission, description, loaded_at,
    min(loaded_at) OVER (PARTITION BY provider_name, transaction_id) AS first_loaded_at
FROM bank_postings WHERE provider_name <> '' AND transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY provider_name, transaction_id ORDER BY loaded_at DESC, posting_id DESC
) = 1
"""

_EARLIER_BOOKS = build_books_ctes(f"loaded_at < '{LATEST_LOAD}'")

REFRESH_MONTHLY_BASE = f"""
SELECT fresh.*,
    CASE WHEN stale.year_month IS NULL THEN 'new' WHEN fresh = stale THEN 'same' ELSE 'changed' END
        AS row_state
FROM ({MONTHLY_PROVIDER_BASE}) fresh
LEFT JOIN (WITH {_EARLIER_BOOKS} {BASE_OF_BOOKS}) stale USING (year_month, provider_name, currency)
"""
