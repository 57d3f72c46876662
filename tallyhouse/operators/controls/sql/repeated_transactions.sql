WITH transactions AS (
    SELECT source_id, ledger_line, list(body ORDER BY body) AS bodies
    FROM ({{postings_with_content}})
    WHERE version_to IS NULL
    GROUP BY ALL
)
SELECT source_id, ledger_line, min(ledger_line) OVER alike AS first_line, count(*) OVER alike AS copies,
       len(bodies) AS postings
FROM transactions
WINDOW alike AS (PARTITION BY source_id, bodies)
QUALIFY ledger_line > first_line
