WITH days AS (
    SELECT unnest(generate_series(min(ledger_date), max(ledger_date), INTERVAL 1 DAY))::DATE AS d
    FROM ledger_content
), periods AS (
    SELECT d, unnest(['day', 'month', 'year']) AS grain FROM days
)
SELECT grain, date_trunc(grain, d)::DATE AS period_start, count(source_id) > 0 AS has_data,
       count(source_id) AS stored_rows, count(source_id) FILTER (version_to IS NULL) AS live_rows
FROM periods LEFT JOIN ledger_content ON ledger_date = d
GROUP BY ALL
