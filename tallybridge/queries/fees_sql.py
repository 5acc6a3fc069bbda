"""Reference SQL for the fee queries."""

from tallybridge.queries.shared_sql import (
    BOOKS_CTES,
    IS_OWN,
    IS_PAYOUT,
    MATCHES,
    MONTH,
    total,
)

TRANSFER_SWEEP_FEES = f"""
WITH {BOOKS_CTES}
SELECT posting_id, successor.debit AS next_debit, successor.commission AS next_commission,
    fee_moved, fee
FROM postings
"""

# FIFO matching per account and amount: each credit in turn is matched to the earliest unmatched
# debit at or after its timestamp.
SWEEP_TIMELINESS = f"""
WITH RECURSIVE dated AS (
    SELECT *, [client_name, provider_name, currency] AS account FROM bank_postings
    WHERE client_name || provider_name || currency IS NOT NULL AND datetime IS NOT NULL
),
credits AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY account, credit ORDER BY datetime, posting_id) AS n
    FROM dated WHERE credit > 0
),
debits AS (
    SELECT account, debit AS credit, list(datetime ORDER BY datetime) AS times
    FROM dated GROUP BY ALL
),
served AS (
    SELECT account, credit, n, [t FOR t IN times IF t >= datetime] AS free
    FROM credits JOIN debits USING (account, credit) WHERE n = 1
    UNION ALL
    SELECT c.account, c.credit, c.n, [t FOR t IN s.free[2:] IF t >= c.datetime]
    FROM served s JOIN credits c ON c.account = s.account AND c.credit = s.credit AND c.n = s.n + 1
),
delays AS (
    SELECT *, free[1] AS swept_at, (epoch_us(swept_at) - epoch_us(datetime)) // 1000000 AS delay
    FROM credits LEFT JOIN served USING (account, credit, n)
)
SELECT {MONTH} AS year_month, provider_name, currency, count(*) AS n_credits,
    count(swept_at) AS n_swept,
    count(*) FILTER (swept_at::DATE > datetime::DATE) AS n_overnight,
    {total("credit", "swept_at IS NULL")} AS unswept_credit,
    avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM delays GROUP BY 1, 2, 3
"""

# Cast through VARCHAR to get the double nearest to each decimal value.
AUDIT_COMMISSIONS = f"""
WITH {BOOKS_CTES}
SELECT r.*, commission_banks::VARCHAR::DOUBLE / amount::VARCHAR::DOUBLE AS bank_fact_commission,
    payout_price::VARCHAR::DOUBLE AS dict_commissions,
    coalesce(bank_fact_commission = dict_commissions, false) AS is_correct_commission
FROM reconciliation r LEFT JOIN terms USING (provider_name, currency)
"""

AUDIT_COMMISSIONS_TOLERANT = f"""
WITH {BOOKS_CTES}
SELECT posting_id, entry_id, commission_banks,
    round(amount * payout_price, 6)::DECIMAL(38, 6) AS expected_fee,
    round(commission_banks - amount * payout_price, 6)::DECIMAL(38, 6) AS fee_gap,
    (abs(commission_banks - amount * payout_price) <= 0.005) IS TRUE AS is_correct_commission
FROM reconciliation LEFT JOIN terms USING (provider_name, currency)
"""

FEE_DISCREPANCY_SUMMARY = f"""
SELECT provider_name, currency, count(*) AS n_rows, count(*) - count(gap) AS n_unchecked,
    count(*) FILTER (gap IS DISTINCT FROM 0) AS n_flagged,
    max(gap) AS max_rate_gap, avg(gap) AS mean_rate_gap
FROM (SELECT *, abs(bank_fact_commission - dict_commissions) AS gap FROM ({AUDIT_COMMISSIONS}))
GROUP BY 1, 2
"""

BANK_OVERCHARGE_CLAIMS = f"""
WITH {BOOKS_CTES},
gaps AS (
    SELECT DISTINCT * EXCLUDE (posting_id, loaded_at), commission - debit * payout_price AS gap
    FROM bank_postings JOIN terms USING (provider_name, currency)
    WHERE debit > 0 AND datetime IS NOT NULL AND commission IS NOT NULL
)
SELECT {MONTH} AS year_month, provider_name, currency, count(*) AS n_debits,
    count(*) FILTER (gap > 0.005) AS n_over, count(*) FILTER (gap < -0.005) AS n_under,
    round(coalesce(sum(gap) FILTER (gap > 0.005), 0), 2)::DECIMAL(38, 2) AS overcharged,
    round(coalesce(sum(-gap) FILTER (gap < -0.005), 0), 2)::DECIMAL(38, 2) AS undercharged,
    overcharged - undercharged AS net_claim
FROM gaps GROUP BY 1, 2, 3
"""

UNREPORTED_BANK_FEES = f"""
WITH {BOOKS_CTES},
kinds AS (
    SELECT *, CASE
        WHEN posting_id IN (SELECT fee_posting_id FROM credits c JOIN entries e ON {MATCHES})
            THEN 'matched'
        WHEN posting_id IN (SELECT fee_posting_id FROM credits) THEN 'unmatched'
        ELSE 'stranded' END AS kind
    FROM bank_postings
)
SELECT {MONTH} AS year_month, provider_name, currency,
    {total("commission", "kind = 'matched'")} AS matched_fees,
    {total("commission", "kind = 'unmatched'")} AS unmatched_fees,
    {total("commission", "kind = 'stranded'")} AS stranded_fees, {total("commission")} AS total_fees
FROM kinds GROUP BY 1, 2, 3
"""

CHARGED_RATE_PERIODS = f"""
WITH {BOOKS_CTES},
debits AS (
    SELECT provider_name, currency, datetime::DATE AS day,
        (abs(commission) * 1000000)::HUGEINT * 10000 AS dividend,
        (debit * 1000000)::HUGEINT AS divisor,
        sign(commission) * (dividend // divisor + (2 * (dividend % divisor) >= divisor)::INT) AS bp
    FROM bank_postings
    WHERE debit > 0 AND commission IS NOT NULL AND datetime IS NOT NULL
        AND provider_name IS NOT NULL AND currency IS NOT NULL
),
days AS (
    SELECT provider_name, currency, day, first(bp ORDER BY n DESC, bp) AS bp, sum(n) AS n
    FROM (SELECT provider_name, currency, day, bp, count(*) AS n FROM debits GROUP BY ALL)
    GROUP BY 1, 2, 3
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY provider_name, currency ORDER BY day)
        - row_number() OVER (PARTITION BY provider_name, currency, bp ORDER BY day) AS run
    FROM days
)
SELECT provider_name, currency, min(day) AS first_date, max(day) AS last_date,
    bp::BIGINT AS rate_bp, count(*)::INT AS n_days, sum(n)::BIGINT AS n_debits,
    round(min(payout_price) * 10000)::BIGINT AS tariff_bp
FROM runs LEFT JOIN terms USING (provider_name, currency)
GROUP BY provider_name, currency, bp, run
"""

TARIFF_COVERAGE_GAPS = f"""
WITH {BOOKS_CTES},
used AS (
    SELECT 'bank' AS side, provider_name, currency, credit AS money, datetime FROM bank_postings
    UNION ALL
    SELECT 'register', provider_name, currency, amount, datetime FROM register_entries
)
SELECT side, provider_name, currency, count(*) AS n_rows, {total("money")} AS volume,
    min(datetime) AS first_at, max(datetime) AS last_at
FROM used ANTI JOIN terms USING (provider_name, currency)
WHERE provider_name IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2, 3
"""

MIN_DEPOSIT_BREACHES = f"""
WITH {BOOKS_CTES}
SELECT client_name, provider_name, currency, count(*) AS n_credits,
    count(*) FILTER (credit < min_deposit) AS n_breaches,
    {total("min_deposit - credit", "credit < min_deposit")} AS shortfall,
    max(datetime) FILTER (credit < min_deposit) AS last_breach_at
FROM credits JOIN terms USING (provider_name, currency)
GROUP BY 1, 2, 3 HAVING n_breaches > 0
"""

REPRICE_AT_OTHER_BANKS = f"""
WITH {BOOKS_CTES},
traffic AS (
    SELECT client_name, currency, {total("credit", "credit > 0")} AS inflow,
        {total("debit", "debit > 0")} AS outflow, {total("commission")} AS fees_paid
    FROM bank_postings WHERE client_name IS NOT NULL GROUP BY 1, 2
)
SELECT traffic.*, provider_name AS best_bank,
    round(inflow * payin_price + outflow * payout_price, 2)::DECIMAL(38, 2) AS best_cost,
    fees_paid - best_cost::DECIMAL(38, 6) AS saving
FROM traffic JOIN terms USING (currency) WHERE NOT ({IS_OWN})
QUALIFY row_number() OVER (PARTITION BY client_name, currency ORDER BY best_cost, best_bank) = 1
"""

AUDIT_PAYOUT_COMMISSIONS = f"""
WITH {BOOKS_CTES}
SELECT entry_id, account_name, currency, amount, coalesce(commission, 0) AS charged,
    round(amount * payout_price, 6)::DECIMAL(38, 6) AS expected,
    CASE WHEN payout_price IS NULL THEN 'no_tariff'
        WHEN charged - amount * payout_price > 0.005 THEN 'over'
        WHEN charged - amount * payout_price < -0.005 THEN 'under' END AS finding
FROM (FROM entries WHERE {IS_PAYOUT} AND amount > 0)
LEFT JOIN (FROM terms WHERE {IS_OWN}) USING (currency)
WHERE finding IS NOT NULL
"""

UNPAID_ACCOUNT_FEES = f"""
WITH {BOOKS_CTES}
SELECT account_name, currency, {MONTH} AS year_month, due, {total("amount", IS_OWN)} AS paid,
    count(*) FILTER ({IS_OWN}) AS n_payments,
    CASE WHEN n_payments = 0 THEN 'unpaid' WHEN paid < due THEN 'short' ELSE 'over' END AS status
FROM entries
JOIN (SELECT currency, price_per_month AS due FROM terms WHERE {IS_OWN}) USING (currency)
WHERE account_name IS NOT NULL AND datetime IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING paid <> due
"""

MISSING_SERVICE_MONTHS = f"""
SELECT {MONTH} AS year_month, currency, count(*) AS n_entries,
    count(DISTINCT account_name) AS n_accounts
FROM register_entries WHERE datetime IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2 HAVING NOT bool_or({IS_OWN})
"""
