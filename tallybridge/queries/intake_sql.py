"""Reference SQL for the ingestion queries that do not require CSV or ZIP parsing."""


def _parse_money_sql(expr: str, sql_type: str = "DECIMAL(20, 6)") -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {sql_type}) END"


_DATETIME = """
CASE WHEN regexp_full_match(datetime, '[0-9]{4}(-[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}')
    AND datetime NOT LIKE '0000%' THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END
"""

_FEED_TEXT = """
SELECT batch_id, record_no, cells['account_name'] AS account_name, cells['datetime'] AS datetime,
    cells['transaction_id'] AS transaction_id, cells['provider_name'] AS provider_name,
    cells['client_name'] AS client_name, cells['currency'] AS currency,
    CASE WHEN map_contains(cells, 'credit') THEN cells['credit']
        WHEN cells['Debi/Credit'] = 'C' THEN cells['amount']
        WHEN cells['Debi/Credit'] = 'D' THEN '0' END AS credit,
    CASE WHEN map_contains(cells, 'debit') THEN cells['debit']
        WHEN cells['Debi/Credit'] = 'D' THEN cells['amount']
        WHEN cells['Debi/Credit'] = 'C' THEN '0' END AS debit,
    replace(cells['commission'], ',', '.') AS commission,
    if(map_contains(cells, 'payment info'), cells['payment info'], cells['description'])
        AS description
FROM statement_records
"""

NORMALIZE_STATEMENT_LAYOUTS = f"""
SELECT * REPLACE (
    {_DATETIME} AS datetime, {_parse_money_sql("credit")} AS credit, {_parse_money_sql("debit")} AS debit,
    {_parse_money_sql("commission")} AS commission
) FROM ({_FEED_TEXT})
"""

VALIDATE_STATEMENTS = f"""
SELECT batch_id, record_no, field_name, bad_value
FROM (SELECT *, {_DATETIME} AS parsed_time FROM ({_FEED_TEXT}))
UNPIVOT INCLUDE NULLS (
    bad_value FOR field_name IN (COLUMNS(* EXCLUDE (batch_id, record_no, parsed_time)))
)
WHERE bad_value IS NULL OR CASE
    WHEN field_name IN ('account_name', 'transaction_id') THEN bad_value = ''
    WHEN field_name = 'currency' THEN bad_value NOT IN (SELECT code FROM currency_codes)
    WHEN field_name = 'datetime' THEN parsed_time IS NULL
    WHEN field_name IN ('credit', 'debit', 'commission')
        THEN {_parse_money_sql("bad_value", "DECIMAL(38, 24)")} IS NULL
END
"""

QUARANTINE_STATEMENT_RECORDS = f"""
SELECT batch_id, count(*) - count(bad.record_no) AS n_good, count(bad.record_no) AS n_bad,
    min(bad.record_no) AS first_bad_record_no, n_bad = 0 AS is_clean
FROM (SELECT DISTINCT batch_id, record_no FROM statement_records)
LEFT JOIN (SELECT DISTINCT batch_id, record_no FROM ({VALIDATE_STATEMENTS})) bad
    USING (batch_id, record_no)
GROUP BY batch_id
"""

REPEATED_DELIVERIES = """
WITH deliveries AS (
    SELECT 'statement_archives' AS source_table, archive_id AS delivery_id, archive_name AS name,
        received_at, zip_bytes AS content
    FROM statement_archives
    UNION ALL
    SELECT 'statement_files', file_id, file_name, received_at, encode(csv_text) FROM statement_files
    UNION ALL
    SELECT 'register_files', export_id, file_name, received_at, encode(csv_text) FROM register_files
)
SELECT source_table, delivery_id, first_value(delivery_id) OVER same AS original_id,
    octet_length(content) AS n_bytes, name <> first_value(name) OVER same AS is_renamed
FROM deliveries
WINDOW same AS (PARTITION BY source_table, content ORDER BY received_at, delivery_id)
QUALIFY delivery_id <> original_id
"""
