WITH doomed AS (
    SELECT ledger_version FROM ledger_versions JOIN ledger_metadata USING (ledger_version)
    WHERE metadata_label = 'hostname' AND metadata_value = 'shell.umbrella.example'
)
SELECT table_name, source_id, count(*) AS rows_before,
       count(*) FILTER ((named[1] IN (FROM doomed) OR named[2] IN (FROM doomed)) IS NOT TRUE) AS rows_after
FROM ({{rows_with_links}})
GROUP BY table_name, source_id
