"""The sampling and screening queries with exact results, in plain SQL."""

MONETARY_UNIT_SAMPLE = """
WITH stretches AS (
    SELECT posting_id, currency, credit,
        sum(credit) OVER (PARTITION BY currency ORDER BY posting_id) AS running_total,
        sum(credit) OVER (PARTITION BY currency) AS grand_total
    FROM bank_postings WHERE credit > 0 AND currency IS NOT NULL
),
points AS (SELECT *, (2 * unnest(range(100)) + 1) * grand_total AS point_x200 FROM stretches)
SELECT posting_id, currency, credit, running_total, count(*)::INT AS n_hits
FROM points WHERE 200 * (running_total - credit) < point_x200 AND point_x200 <= 200 * running_total
GROUP BY ALL
"""

UNUSUAL_DEPOSITS = """
WITH credits AS (
    SELECT posting_id, client_name, currency, credit FROM bank_postings WHERE credit > 0
),
medians AS (
    SELECT client_name, currency, list_sort(list(credit))[(count(*) + 1) // 2] AS typical
    FROM credits GROUP BY 1, 2 HAVING count(*) >= 10
),
spreads AS (
    SELECT client_name, currency, typical,
        list_sort(list(abs(credit - typical)))[(count(*) + 1) // 2]::DECIMAL(20, 6) AS spread
    FROM credits JOIN medians USING (client_name, currency) GROUP BY 1, 2, 3
)
SELECT credits.*, typical, spread, (credit - typical) / spread AS score
FROM credits JOIN spreads USING (client_name, currency)
WHERE spread > 0 AND credit - typical > 10 * spread
"""
