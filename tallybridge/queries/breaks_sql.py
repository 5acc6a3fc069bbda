"""Reference SQL for the reconciliation break queries, enumerating every candidate pair."""

from tallybridge.queries.shared_sql import BOOKS_CTES, LAG, SAME_ACCOUNT, SAME_PAYMENT

_LINKS = f"""
links AS (
    SELECT posting_id, entry_id, {LAG} AS lag
    FROM open_credits c JOIN open_entries e ON {SAME_PAYMENT} AND abs({LAG}) <= 3600e6
)
"""

RECONCILIATION_BREAK_REASONS = f"""
WITH {BOOKS_CTES},
candidates AS (
    SELECT c, e FROM open_credits c JOIN open_entries e ON c.datetime = e.datetime
    UNION ALL
    SELECT c, e FROM open_credits c JOIN open_entries e
        ON {SAME_PAYMENT} AND abs({LAG}) <= 48 * 3600e6
),
comparisons AS (
    SELECT c.posting_id, e.entry_id, [
        (c.credit = e.amount) IS TRUE, (c.client_name = e.client_name) IS TRUE,
        (c.provider_name = e.provider_name) IS TRUE, (c.currency = e.currency) IS TRUE,
        (c.datetime = e.datetime) IS TRUE
    ] AS agrees FROM candidates
),
near_misses AS (
    SELECT posting_id, entry_id, list_position(agrees, false) AS reason_no
    FROM comparisons WHERE list_sum(agrees::INT[]) = 4
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY reason_no, entry_id) = 1
)
SELECT posting_id,
    coalesce(['amount', 'client', 'provider', 'currency', 'time'][reason_no], 'absent') AS reason,
    entry_id
FROM open_credits LEFT JOIN near_misses USING (posting_id)
"""

SPLIT_DEPOSIT_MATCHES = f"""
WITH {BOOKS_CTES},
parts AS (
    SELECT posting_id, credit, entry_id, amount FROM open_credits c
    JOIN open_entries e ON {SAME_ACCOUNT} AND amount > 0 AND abs({LAG}) <= 900e6
)
SELECT posting_id, min([a.entry_id, b.entry_id])[1] AS first_entry_id,
    min([a.entry_id, b.entry_id])[2] AS second_entry_id, count(*) AS n_splits
FROM parts a JOIN parts b USING (posting_id)
WHERE a.entry_id < b.entry_id AND a.amount + b.amount = a.credit
GROUP BY posting_id
"""

# Greedy matching: accept a pair that ranks first among the remaining candidates for both its
# posting and its entry, then drop the other candidates that involve either one.
MATCH_LEFTOVERS_CLOSEST_FIRST = f"""
WITH RECURSIVE {BOOKS_CTES}, {_LINKS},
steps AS (
    SELECT posting_id, entry_id, lag, false AS is_accepted FROM links
    UNION ALL
    SELECT posting_id, entry_id, lag,
        row_number() OVER (PARTITION BY posting_id ORDER BY abs(lag), entry_id) = 1
        AND row_number() OVER (PARTITION BY entry_id ORDER BY abs(lag), posting_id) = 1
    FROM (
        FROM steps
        QUALIFY NOT bool_or(is_accepted) OVER (PARTITION BY posting_id)
            AND NOT bool_or(is_accepted) OVER (PARTITION BY entry_id)
    )
)
SELECT posting_id, entry_id, lag // 1000000 AS lag_seconds FROM steps WHERE is_accepted
"""

AMBIGUOUS_MATCH_GROUPS = f"""
WITH RECURSIVE {BOOKS_CTES}, {_LINKS},
reached AS (
    SELECT posting_id AS origin, posting_id, entry_id FROM links
    UNION
    SELECT origin, b.posting_id, b.entry_id FROM reached r
    JOIN links a ON a.entry_id = r.entry_id JOIN links b ON b.posting_id = a.posting_id
),
members AS (
    SELECT 'bank' AS side, posting_id AS item_id, min(origin) AS case_id FROM reached GROUP BY 2
    UNION ALL
    SELECT 'register', entry_id, min(origin) FROM reached GROUP BY 2
)
SELECT *, count(*) FILTER (side = 'bank') OVER (PARTITION BY case_id) AS n_credits,
    count(*) FILTER (side = 'register') OVER (PARTITION BY case_id) AS n_entries
FROM members
"""

CLIENT_NAME_CLUSTERS = f"""
WITH RECURSIVE {BOOKS_CTES},
spellings AS (
    SELECT client_name AS spelling, count(*) AS n_rows,
        trim(lower(nfc_normalize(client_name)), ' ') AS plain
    FROM (SELECT client_name FROM bank_postings UNION ALL SELECT client_name FROM entries)
    WHERE client_name <> '' GROUP BY client_name
),
shortened AS (
    SELECT plain, i, left(plain, i - 1) || substr(plain, i + 1) AS remainder
    FROM (SELECT DISTINCT plain, unnest(generate_series(1, length(plain))) AS i FROM spellings)
),
links AS (
    SELECT x.plain AS a, y.plain AS b FROM shortened x JOIN shortened y USING (i, remainder)
    UNION
    SELECT unnest([plain, remainder]), unnest([remainder, plain]) FROM shortened
    WHERE remainder IN (SELECT plain FROM spellings)
),
reached AS (
    SELECT plain AS origin, plain FROM spellings
    UNION
    SELECT origin, b FROM reached JOIN links ON plain = a
)
SELECT own.spelling, own.n_rows,
    first(other.spelling ORDER BY other.n_rows DESC, other.spelling) AS canonical_name,
    count(*) AS n_spellings
FROM spellings own JOIN reached r ON r.origin = own.plain
JOIN spellings other ON other.plain = r.plain
GROUP BY 1, 2
"""
