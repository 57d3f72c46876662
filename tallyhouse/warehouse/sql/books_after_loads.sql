-- The live postings by label once the staged loads are applied, and whether the label then has a version.
WITH newest AS (
    SELECT * FROM ({{staged_postings}}) QUALIFY load_id = max(load_id) OVER (PARTITION BY ledger_label)
)
SELECT *, true AS has_version FROM newest
UNION ALL BY NAME
SELECT *, source_id IN (SELECT source_id FROM ledger_versions) AS has_version
FROM ledger_content JOIN ledger_sources USING (source_id) ANTI JOIN newest USING (ledger_label)
WHERE version_to IS NULL
