"""Reference SQL for the balance and client queries."""

from tallybridge.queries.shared_sql import (
    BOOKS_CTES,
    IS_INCOME,
    IS_OUTCOME,
    IS_OWN,
    IS_PAYOUT,
    MONTH,
    total,
)

_IS_ACCOUNT_FEE = f"{IS_OUTCOME} AND {IS_OWN}"
_MOVEMENTS = """
FROM register_entries WHERE operation_type IN ('income', 'outcome')
    AND account_name IS NOT NULL AND currency IS NOT NULL AND datetime IS NOT NULL
"""

RUNNING_ACCOUNT_BALANCES = """
SELECT posting_id,
    (coalesce(credit, 0) - coalesce(debit, 0) - coalesce(commission, 0))::DECIMAL(38, 6)
        AS movement,
    sum(movement) OVER (
        PARTITION BY client_name, provider_name, currency ORDER BY datetime, posting_id
    ) AS balance
FROM bank_postings
WHERE client_name || provider_name || currency IS NOT NULL AND datetime IS NOT NULL
"""

DAILY_CASH_POSITION = f"""
WITH dated AS (
    SELECT *, datetime::DATE AS booking_date FROM bank_postings
    WHERE provider_name IS NOT NULL AND currency IS NOT NULL AND datetime IS NOT NULL
),
calendar AS (
    SELECT provider_name, currency, unnest(
        generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY)
    )::DATE AS booking_date
    FROM dated GROUP BY 1, 2
),
days AS (
    SELECT provider_name, currency, booking_date, {total("credit")} AS inflow,
        {total("debit")} AS outflow, {total("commission")} AS fees,
        sum(inflow - outflow - fees) OVER (
            PARTITION BY provider_name, currency ORDER BY booking_date
        ) AS closing_balance
    FROM calendar LEFT JOIN dated USING (provider_name, currency, booking_date) GROUP BY 1, 2, 3
)
SELECT *, min(closing_balance) OVER (
    PARTITION BY provider_name, currency ORDER BY booking_date ROWS 29 PRECEDING
) AS lowest_30_days
FROM days
"""

CLIENT_MONTHLY_STATEMENTS = f"""
WITH dated AS (SELECT *, date_trunc('month', datetime) AS month {_MOVEMENTS}),
calendar AS (
    SELECT account_name, currency,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM dated GROUP BY 1, 2
),
months AS (
    SELECT account_name, currency, month, {total("amount", IS_INCOME)} AS deposits,
        {total("amount", IS_PAYOUT)} AS payouts, {total("commission", IS_OUTCOME)} AS commissions,
        {total("amount", _IS_ACCOUNT_FEE)} AS account_fees,
        sum(deposits - payouts - commissions - account_fees) OVER (
            PARTITION BY account_name, currency ORDER BY month
        ) AS closing_balance
    FROM calendar LEFT JOIN dated USING (account_name, currency, month) GROUP BY 1, 2, 3
)
SELECT account_name, currency, strftime(month, '%Y-%m') AS year_month,
    lag(closing_balance, 1, 0) OVER (PARTITION BY account_name, currency ORDER BY month)
        AS opening_balance,
    deposits, payouts, commissions, account_fees, closing_balance
FROM months
"""

OVERDRAFT_SPELLS = f"""
WITH balances AS (
    SELECT account_name, currency, datetime, row_number() OVER account AS place,
        lead(datetime) OVER account AS next_at,
        sum(if(
            {IS_INCOME}, coalesce(amount, 0), -coalesce(amount, 0) - coalesce(commission, 0)
        )) OVER account AS balance
    {_MOVEMENTS}
    WINDOW account AS (PARTITION BY account_name, currency ORDER BY datetime, entry_id)
),
overdrawn AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_name, currency ORDER BY place) AS run
    FROM balances WHERE balance < 0
)
SELECT account_name, currency,
    row_number() OVER (PARTITION BY account_name, currency ORDER BY run) AS spell_no,
    min(datetime) AS started_at, last(next_at ORDER BY place) AS ended_at,
    min(balance) AS lowest_balance
FROM overdrawn GROUP BY account_name, currency, run
"""

FIFO_PAYOUT_FUNDING = f"""
WITH stretches AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY account_name, currency, operation_type ORDER BY datetime, entry_id
    ) AS high, high - amount AS low,
    sum(if({IS_INCOME}, amount, 0)) OVER (PARTITION BY account_name, currency) AS all_income
    {_MOVEMENTS} AND amount > 0
),
o AS (FROM stretches WHERE {IS_OUTCOME}),
i AS (FROM stretches WHERE {IS_INCOME})
SELECT o.entry_id AS outcome_entry_id, i.entry_id AS income_entry_id,
    (least(o.high, i.high) - greatest(o.low, i.low))::DECIMAL(20, 6) AS amount,
    i.datetime > o.datetime AS is_advance
FROM o JOIN i USING (account_name, currency) WHERE o.low < i.high AND i.low < o.high
UNION ALL
SELECT entry_id, NULL, (high - greatest(low, all_income))::DECIMAL(20, 6), true
FROM o WHERE high > all_income
"""

CLIENT_PROFITABILITY = f"""
WITH {BOOKS_CTES},
sides AS (FROM bank_postings UNION ALL BY NAME FROM entries)
SELECT string_split(client_name, '_')[1] AS client, currency,
    {total("commission", IS_OUTCOME)} AS payout_commissions,
    {total("amount", _IS_ACCOUNT_FEE)} AS account_fees,
    {total("commission", "posting_id IS NOT NULL")} AS bank_fees,
    payout_commissions + account_fees - bank_fees AS margin,
    rank() OVER (PARTITION BY currency ORDER BY margin DESC) AS margin_rank
FROM sides WHERE client_name IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2
"""

TOP_CLIENTS = f"""
WITH {BOOKS_CTES},
clients AS (
    SELECT {MONTH} AS year_month, currency, string_split(client_name, '_')[1] AS client,
        sum(amount) AS deposits
    FROM entries WHERE {IS_INCOME} AND amount > 0
        AND account_name IS NOT NULL AND datetime IS NOT NULL AND currency IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT year_month, currency,
    (row_number() OVER (PARTITION BY year_month, currency ORDER BY deposits DESC, client))::INT
        AS place,
    client, deposits,
    deposits / sum(deposits) OVER (PARTITION BY year_month, currency) AS deposit_share
FROM clients QUALIFY place <= 10
"""

SUSPECTED_DOUBLE_PAYOUTS = f"""
WITH RECURSIVE latest AS (
    SELECT * FROM payout_orders WHERE account_name IS NOT NULL AND transaction_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY account_name, transaction_id ORDER BY loaded_at DESC, payout_id DESC
    ) = 1
),
payouts AS (SELECT *, [epoch_us(datetime), payout_id] AS place FROM latest WHERE {IS_PAYOUT}),
repeats AS MATERIALIZED (
    SELECT p.payout_id, p.transaction_id, account_name, currency, p.datetime, amount,
        max(q.place)[2] AS previous_payout_id,
        min(p.place[1] - q.place[1]) // 1000000 AS gap_seconds, count(*) AS n_earlier
    FROM payouts p JOIN payouts q USING (account_name, currency, amount)
    WHERE amount > 0 AND q.place < p.place AND q.datetime >= p.datetime - INTERVAL 72 HOUR
    GROUP BY ALL
),
chains AS (
    SELECT payout_id, previous_payout_id AS reached, 1 AS steps FROM repeats
    UNION ALL
    SELECT c.payout_id, r.previous_payout_id, steps + 1
    FROM chains c JOIN repeats r ON r.payout_id = c.reached
)
SELECT * FROM repeats
JOIN (SELECT payout_id, arg_max(reached, steps) AS first_payout_id FROM chains GROUP BY ALL)
    USING (payout_id)
"""
