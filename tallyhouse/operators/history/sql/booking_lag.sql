WITH lags AS (
    SELECT c.source_id, body, min(timezone('UTC', created_on)::DATE - ledger_date)::INT AS late_by
    FROM ({{postings_with_content}}) c JOIN ledger_versions ON ledger_version = version_from
    WHERE ledger_date IS NOT NULL
    GROUP BY ALL
)
SELECT source_id, count(*) AS contents,
       list_sort(list(late_by))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(late_by))[(9 * count(*) + 9) // 10] AS p90_days,
       max(late_by) AS max_days, count(*) FILTER (late_by < 0) AS post_dated
FROM lags
GROUP BY source_id
