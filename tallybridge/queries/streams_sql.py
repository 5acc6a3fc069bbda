"""Expected output of the streaming jobs once all input is processed, in plain SQL."""

from tallybridge.queries.shared_sql import (
    BOOKS_CTES,
    IS_INCOME,
    IS_OUTCOME,
    IS_PAYOUT,
    MATCHES,
    total,
)

STREAM_DEDUP_POSTINGS = (
    "SELECT DISTINCT * EXCLUDE (posting_id, loaded_at) FROM bank_postings"
)

STREAM_FEE_ALERTS = f"""
WITH {BOOKS_CTES}
SELECT posting_id, provider_name, currency, debit, commission,
    round(debit * payout_price, 6)::DECIMAL(38, 6) AS expected_fee,
    CASE WHEN payout_price IS NULL THEN 'no_tariff' WHEN commission IS NULL THEN 'no_fee'
        WHEN commission - debit * payout_price > 0.005 THEN 'over'
        WHEN commission - debit * payout_price < -0.005 THEN 'under' END AS alert
FROM bank_postings LEFT JOIN terms USING (provider_name, currency)
WHERE debit > 0 AND alert IS NOT NULL
"""

STREAM_DAILY_TURNOVER = f"""
SELECT datetime::DATE AS booking_date, currency, count(*) AS n_entries,
    {total("amount", IS_INCOME)} AS deposits, {total("amount", IS_PAYOUT)} AS payouts,
    {total("commission", IS_OUTCOME)} AS commissions
FROM register_entries WHERE datetime IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2
"""

STREAM_FEE_TRANSFER = (
    f"WITH {BOOKS_CTES} SELECT posting_id, fee_posting_id, fee FROM credits"
)

STREAM_RECONCILIATION = f"""
WITH {BOOKS_CTES}
SELECT posting_id, entry_id, credit,
    CASE WHEN entry_id IS NOT NULL THEN greatest(c.loaded_at, e.loaded_at) END AS matched_at,
    e.transaction_id IS NOT NULL AS is_present_in_register
FROM credits c LEFT JOIN labelled e ON {MATCHES}
"""
