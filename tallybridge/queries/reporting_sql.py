"""The reporting queries in plain SQL."""

from tallybridge.queries.fees_sql import AUDIT_COMMISSIONS
from tallybridge.queries.reconciliation_sql import RECONCILE_REGISTER
from tallybridge.queries.shared_sql import (
    BOOKS_CTES,
    IS_INCOME,
    IS_OUTCOME,
    IS_OWN,
    IS_PAYOUT,
    MONTH,
    total,
)

_LEDGER = f"""
SELECT entry_id, {MONTH} AS year_month, string_split(client_name, '_')[1] AS client,
    provider_name, currency, commission_banks,
    if({IS_INCOME}, amount, 0) AS income_operations,
    if({IS_OUTCOME}, commission, 0) AS income_commissions,
    if({IS_OWN}, coalesce(price_per_month, 0), 0) AS income_service_customers,
    if({IS_PAYOUT}, amount, 0) AS outcome_operations,
    if({IS_INCOME}, commission_banks, 0) AS outcome_commissions,
    if({IS_OWN}, 0, coalesce(price_per_month, 0)) AS outcome_service_banks
FROM labelled
LEFT JOIN (SELECT transaction_id_register, commission_banks FROM reconciliation)
    ON transaction_id = transaction_id_register
LEFT JOIN terms USING (provider_name, currency)
"""

BASE_OF_BOOKS = f"""
SELECT *, outcome_operations + outcome_commissions + outcome_service_banks AS outcome,
    income_operations + income_commissions + income_service_customers AS income
FROM (
    SELECT year_month, provider_name, currency,
        {total("income_operations")} AS income_operations,
        {total("income_commissions")} AS income_commissions,
        {total("income_service_customers")} AS income_service_customers,
        {total("outcome_operations")} AS outcome_operations,
        {total("outcome_commissions")} AS outcome_commissions,
        max(outcome_service_banks)::DECIMAL(38, 6) AS outcome_service_banks
    FROM ({_LEDGER}) WHERE year_month IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2, 3
)
"""

CLASSIFY_LEDGER = f"WITH {BOOKS_CTES} {_LEDGER}"

MONTHLY_PROVIDER_BASE = f"WITH {BOOKS_CTES} {BASE_OF_BOOKS}"

MONTHLY_TURNOVER_REPORT = f"""
SELECT year_month, currency, sum(income) AS income, sum(outcome) AS outcome,
    sum(income - outcome) AS balance
FROM ({MONTHLY_PROVIDER_BASE}) GROUP BY 1, 2
"""

_BASE_BY_TYPE = f"""
UNPIVOT ({MONTHLY_PROVIDER_BASE}) ON COLUMNS('^(income|outcome)_') INTO NAME type VALUE amount
"""

MONTHLY_TYPE_REPORT = f"""
SELECT year_month, currency, type,
    if(type = 'outcome_service_banks', max(amount), sum(amount)) AS amount,
    row_number() OVER (ORDER BY year_month, currency, type) AS line_no
FROM ({_BASE_BY_TYPE}) WHERE type <> 'income_service_customers' GROUP BY 1, 2, 3
"""

MONTHLY_TYPE_REPORT_COMPLETE = f"""
SELECT year_month, currency, type, sum(amount) AS amount FROM ({_BASE_BY_TYPE}) GROUP BY 1, 2, 3
"""

TURNOVER_TREND = f"""
WITH report AS ({MONTHLY_TURNOVER_REPORT}),
calendar AS (
    SELECT currency, strftime(unnest(generate_series(
        min(year_month || '-01')::DATE, max(year_month || '-01')::DATE, INTERVAL 1 MONTH
    )), '%Y-%m') AS year_month
    FROM report GROUP BY currency
),
months AS (
    SELECT year_month, currency, coalesce(income, 0) AS income, coalesce(outcome, 0) AS outcome,
        coalesce(balance, 0) AS balance
    FROM calendar LEFT JOIN report USING (year_month, currency)
)
SELECT *, balance - lag(balance) OVER to_date AS balance_change,
    lag(income, 12) OVER to_date AS income_year_ago,
    sum(balance) OVER (PARTITION BY currency, year_month[:4] ORDER BY year_month) AS balance_ytd,
    sum(balance) OVER to_date AS balance_to_date
FROM months WINDOW to_date AS (PARTITION BY currency ORDER BY year_month)
"""

TURNOVER_WITHOUT_COPIES = f"""
SELECT corrected.*, reported.income - corrected.income AS excess_income,
    reported.outcome - corrected.outcome AS excess_outcome,
    reported.balance - corrected.balance AS excess_balance
FROM ({MONTHLY_TURNOVER_REPORT}) reported
JOIN (
    WITH bank_postings AS (
        SELECT min(posting_id) AS posting_id, * EXCLUDE (posting_id, loaded_at)
        FROM main.bank_postings GROUP BY ALL
    ),
    register_entries AS (
        SELECT min(entry_id) AS entry_id, * EXCLUDE (entry_id, loaded_at)
        FROM main.register_entries GROUP BY ALL
    )
    {MONTHLY_TURNOVER_REPORT}
) corrected USING (year_month, currency)
"""

CLOSING_CHECKLIST = f"""
WITH cases(question, month, failed, unchecked, minor) AS (
    SELECT 'credits_booked', any_value({MONTH}), NOT bool_or(is_present_in_register), false, false
    FROM ({RECONCILE_REGISTER}) GROUP BY posting_id
    UNION ALL
    SELECT 'fees_right', {MONTH}, abs(gap) > 0.005, gap IS NULL,
        abs(gap) <= 0.005 AND NOT is_correct_commission
    FROM (
        SELECT a.*, commission_banks - amount * payout_price AS gap FROM ({AUDIT_COMMISSIONS}) a
        LEFT JOIN tariffs t ON t.bank = a.provider_name AND t.currency = a.currency
    )
    UNION ALL
    SELECT 'months_billed', {MONTH}, NOT bool_or({IS_OWN}), false, false FROM register_entries
    WHERE datetime IS NOT NULL AND currency IS NOT NULL GROUP BY {MONTH}, currency
),
questions(question, what, passed) AS (
    VALUES ('credits_booked', 'bank credits', 'in the register'),
        ('fees_right', 'bank fees', 'as agreed'),
        ('months_billed', 'active months per currency', 'billed')
),
counts AS (
    SELECT question, what, passed, count(cases.question) AS n_cases,
        count(*) FILTER (failed) AS n_failed, count(*) FILTER (unchecked) AS n_unchecked,
        count(*) FILTER (minor) AS n_minor,
        list_sort(list_distinct(list(if(failed, month, NULL)))) AS failed_months
    FROM questions LEFT JOIN cases USING (question) GROUP BY ALL
)
SELECT question,
    if(n_failed > 0, 'no', if(n_unchecked > 0 OR n_cases = 0, 'unknown', 'yes')) AS answer,
    n_cases, n_failed, n_unchecked, n_minor, failed_months,
    CASE WHEN n_cases = 0 THEN printf('There are no %s to check', what)
        WHEN answer = 'yes' THEN printf('All %s are %s', what, passed)
        ELSE printf('%d of %d %s are not %s', n_failed, n_cases, what, passed)
    END || if(n_unchecked > 0, printf('; %d could not be checked.', n_unchecked), '.') AS conclusion
FROM counts
"""

MONTHLY_TRIAL_BALANCE = f"""
WITH movements(datetime, currency, debited, credited, value) AS (
    SELECT datetime, currency, 'bank', 'suspense', credit FROM bank_postings
    UNION ALL SELECT datetime, currency, 'pool', 'bank', debit FROM bank_postings
    UNION ALL SELECT datetime, currency, 'bank_fees', 'bank', commission FROM bank_postings
    UNION ALL SELECT datetime, currency, 'suspense', 'clients', amount
        FROM register_entries WHERE {IS_INCOME}
    UNION ALL SELECT datetime, currency, 'clients', if({IS_OWN}, 'account_fees', 'pool'), amount
        FROM register_entries WHERE {IS_OUTCOME}
    UNION ALL SELECT datetime, currency, 'clients', 'commissions', commission
        FROM register_entries WHERE {IS_OUTCOME}
),
lines AS (
    SELECT date_trunc('month', datetime) AS moved, currency,
        unnest([debited, credited]) AS ledger_account, unnest([value, -value]) AS signed
    FROM movements WHERE value <> 0 AND datetime IS NOT NULL AND currency IS NOT NULL
),
months AS (
    SELECT currency, ledger_account,
        unnest(generate_series(min(moved), (SELECT max(moved) FROM lines), INTERVAL 1 MONTH)) AS m
    FROM lines GROUP BY currency, ledger_account
)
SELECT currency, ledger_account, strftime(m, '%Y-%m') AS year_month,
    {total("signed", "moved < m")} AS opening_balance,
    {total("signed", "moved = m AND signed > 0")} AS debits,
    {total("-signed", "moved = m AND signed < 0")} AS credits,
    {total("signed", "moved <= m")} AS closing_balance
FROM months JOIN lines USING (currency, ledger_account) GROUP BY 1, 2, 3
"""

DASHBOARD_CUBE = f"""
WITH {BOOKS_CTES}
SELECT currency,
    ['month_provider', 'month', 'provider', 'all'][grouping(year_month, provider_name) + 1]
        AS grain,
    year_month, provider_name, count(*) AS n_entries, count(DISTINCT account_name) AS n_accounts,
    {total("amount", IS_INCOME)} AS deposits, {total("amount", IS_PAYOUT)} AS payouts,
    {total("commission", IS_OUTCOME)} AS commissions
FROM (SELECT *, {MONTH} AS year_month FROM labelled)
WHERE datetime IS NOT NULL AND currency IS NOT NULL
GROUP BY currency, CUBE (year_month, provider_name)
"""

LATE_ENTRY_RESTATEMENTS = f"""
SELECT *, sum(added_deposits) OVER known AS known_deposits,
    sum(added_payouts) OVER known AS known_payouts
FROM (
    SELECT {MONTH} AS year_month, currency, strftime(loaded_at, '%Y-%m') AS load_month,
        date_diff('month', datetime, loaded_at)::INT AS months_late, count(*) AS n_entries,
        {total("amount", IS_INCOME)} AS added_deposits,
        {total("amount", IS_PAYOUT)} AS added_payouts
    FROM register_entries WHERE datetime IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2, 3, 4
)
WINDOW known AS (PARTITION BY year_month, currency ORDER BY load_month)
"""
