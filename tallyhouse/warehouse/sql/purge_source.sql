WITH dormant AS (
    SELECT source_id FROM ledger_sources
    EXCEPT
    SELECT source_id FROM ledger_versions WHERE created_on >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
), doomed AS (
    SELECT ledger_version FROM ledger_versions JOIN dormant USING (source_id)
)
SELECT table_name, source_id, count(*) AS rows_before,
       count(*) FILTER (
           (source_id IN (FROM dormant) OR named[1] IN (FROM doomed) OR named[2] IN (FROM doomed)) IS NOT TRUE
       ) AS rows_after
FROM ({{rows_with_links}})
GROUP BY table_name, source_id
