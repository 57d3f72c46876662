WITH undone AS (
    SELECT ledger_version FROM ledger_versions WHERE created_on >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT * REPLACE (if(version_to IN (FROM undone), NULL, version_to) AS version_to)
FROM ledger_content
WHERE version_from NOT IN (FROM undone)
