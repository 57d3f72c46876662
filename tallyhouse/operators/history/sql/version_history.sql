WITH counted AS (
    SELECT ledger_version, source_id, created_on,
           count(*) FILTER (version_from = ledger_version) AS rows_opened,
           count(*) FILTER (version_to = ledger_version) AS rows_closed,
           count(*) FILTER (version_from <= ledger_version AND (version_to IS NULL OR version_to > ledger_version))
               AS rows_valid
    FROM ledger_versions LEFT JOIN ledger_content USING (source_id)
    WHERE source_id IS NOT NULL
    GROUP BY ALL
)
SELECT ledger_version, source_id, created_on, (row_number() OVER in_order)::INT AS version_no,
       lag(ledger_version) OVER in_order AS previous_version, rows_opened, rows_closed, rows_valid
FROM counted
WINDOW in_order AS (PARTITION BY source_id ORDER BY ledger_version)
