WITH loads AS (
    SELECT load_id, ledger_label, list(body ORDER BY body) AS bodies FROM ({{staged_postings}}) GROUP BY ALL
)
SELECT load_id, ledger_label, len(bodies) AS row_count, first(load_id) OVER alike AS first_load_id,
       first(ledger_label) OVER alike AS first_label, row_number() OVER alike > 1 AS is_duplicate
FROM loads
WINDOW alike AS (PARTITION BY bodies ORDER BY load_id)
