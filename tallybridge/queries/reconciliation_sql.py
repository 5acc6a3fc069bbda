"""The reconciliation queries in plain SQL."""

from tallybridge.queries.shared_sql import (
    BOOKS_CTES,
    IS_INCOME,
    LAG,
    MATCHES,
    MONTH,
    SAME_PAYMENT,
    total,
)

RECONCILE_REGISTER = f"WITH {BOOKS_CTES} SELECT * FROM reconciliation"

RECONCILE_ONE_TO_ONE = f"""
WITH {BOOKS_CTES},
c AS (
    SELECT *, row_number() OVER (
        PARTITION BY client_name, provider_name, currency, credit, datetime ORDER BY posting_id
    ) AS k FROM credits
),
e AS (
    SELECT *, row_number() OVER (
        PARTITION BY client_name, provider_name, currency, amount, datetime ORDER BY entry_id
    ) AS k FROM entries WHERE {IS_INCOME}
)
SELECT posting_id, entry_id,
    CASE WHEN entry_id IS NULL THEN 'bank_only' WHEN posting_id IS NULL THEN 'register_only'
        ELSE 'matched' END AS status,
    coalesce(c.currency, e.currency) AS currency, coalesce(credit, amount) AS amount
FROM c FULL JOIN e ON {MATCHES} AND c.k = e.k
"""

RECONCILE_NEAREST_TIME = f"""
WITH {BOOKS_CTES}
SELECT posting_id,
    first(entry_id ORDER BY abs({LAG}), entry_id) AS entry_id,
    first({LAG} // 1000000 ORDER BY abs({LAG}), entry_id) AS lag_seconds,
    count(entry_id) AS n_candidates
FROM credits c LEFT JOIN (FROM entries WHERE {IS_INCOME}) e
    ON {SAME_PAYMENT} AND abs({LAG}) <= 3600e6
GROUP BY posting_id
"""

UNBACKED_REGISTER_INCOME = f"""
WITH {BOOKS_CTES}
SELECT entry_id, transaction_id, client_name, provider_name, currency, datetime, amount
FROM open_entries
"""

REGISTER_COVERAGE = f"""
WITH {BOOKS_CTES},
judged AS (
    SELECT *, EXISTS (FROM labelled e WHERE {MATCHES} AND e.transaction_id IS NOT NULL) AS present
    FROM credits c
)
SELECT {MONTH} AS year_month, provider_name, currency, count(*) AS n_credits,
    count(*) FILTER (present) AS n_present, {total("credit", "NOT present")} AS missing_credit,
    bool_and(present) AS all_present
FROM judged GROUP BY 1, 2, 3
"""

UNMATCHED_CREDIT_AGING = f"""
WITH {BOOKS_CTES},
aged AS (
    SELECT *, (SELECT max(datetime)::DATE FROM bank_postings) - datetime::DATE AS days
    FROM open_credits
)
SELECT provider_name, currency,
    CASE WHEN days IS NULL THEN 'undated' WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60'
        WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS age_bucket,
    count(*) AS n_credits, sum(credit) AS open_credit, min(datetime) AS oldest_at
FROM aged GROUP BY 1, 2, 3
"""

DAILY_CONTROL_TOTALS = f"""
WITH sides AS (
    SELECT * FROM bank_postings WHERE credit > 0
    UNION ALL BY NAME SELECT * FROM register_entries WHERE {IS_INCOME}
)
SELECT datetime::DATE AS booking_date, provider_name, currency,
    count(posting_id) AS n_credits, {total("credit")} AS bank_total,
    count(entry_id) AS n_entries, {total("amount")} AS register_total,
    bank_total - register_total AS difference,
    difference = 0 AND n_credits = n_entries AS is_balanced
FROM sides GROUP BY 1, 2, 3
"""

OPEN_ITEMS_BY_DAY = f"""
WITH {BOOKS_CTES},
lives AS (
    SELECT currency, credit, loaded_at::DATE AS opened,
        (SELECT min(greatest(e.loaded_at, c.loaded_at))::DATE FROM entries e WHERE {MATCHES})
            AS cleared
    FROM credits c WHERE currency IS NOT NULL
),
days AS (SELECT DISTINCT currency, unnest([opened, cleared]) AS load_date FROM lives),
states AS (
    SELECT *, opened <= load_date AND coalesce(cleared > load_date, true) AS is_open
    FROM days JOIN lives USING (currency) WHERE load_date IS NOT NULL
)
SELECT currency, load_date, count(*) FILTER (opened = load_date) AS n_opened,
    count(*) FILTER (cleared = load_date) AS n_cleared, count(*) FILTER (is_open) AS n_open,
    {total("credit", "is_open")} AS open_credit
FROM states GROUP BY 1, 2
"""

MATCH_FANOUT_REPORT = f"""
WITH {BOOKS_CTES},
pairs AS (
    SELECT e.transaction_id, count(*) AS n_pairs, count(DISTINCT posting_id) AS n_credits
    FROM credits c JOIN entries e ON {MATCHES} GROUP BY 1
)
SELECT transaction_id, count(*) AS n_entries, n_credits, n_pairs,
    (n_pairs - 1) * {total("amount", IS_INCOME)} AS excess_income
FROM entries JOIN pairs USING (transaction_id)
WHERE n_pairs >= 2 GROUP BY transaction_id, n_credits, n_pairs
"""

STATEMENT_DAY_GAPS = f"""
WITH covered AS (
    SELECT DISTINCT provider_name, datetime::DATE AS day FROM bank_postings
    WHERE provider_name IS NOT NULL AND datetime IS NOT NULL
),
gaps AS (
    SELECT provider_name, day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY provider_name ORDER BY day) - 1 AS gap_end
    FROM covered
)
SELECT *, (gap_end - gap_start + 1)::INT AS n_days, (
    SELECT count(*) FROM register_entries e
    WHERE {IS_INCOME} AND e.provider_name = g.provider_name
        AND datetime::DATE BETWEEN gap_start AND gap_end
) AS n_register_entries
FROM gaps g WHERE gap_end >= gap_start
"""

RECONCILIATION_BRIDGE = f"""
SELECT strftime(coalesce(c.datetime, e.datetime), '%Y-%m') AS year_month,
    coalesce(c.provider_name, e.provider_name) AS provider_name, pairs.currency,
    {total("credit")} AS bank_total, {total("credit", "status = 'bank_only'")} AS bank_only,
    {total("e.amount", "status = 'register_only'")} AS register_only,
    {total("e.amount")} AS register_total
FROM ({RECONCILE_ONE_TO_ONE}) pairs
LEFT JOIN bank_postings c USING (posting_id) LEFT JOIN register_entries e USING (entry_id)
GROUP BY 1, 2, 3
"""
