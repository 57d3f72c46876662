WITH known AS (
    SELECT source_id, max(ledger_version) AS as_of_version FROM ledger_versions
    WHERE created_on <= TIMESTAMPTZ '2023-07-01 00:00:00+00'
    GROUP BY ALL
)
SELECT k.*, c.* EXCLUDE (source_id, version_to)
FROM known k JOIN ledger_content c ON c.source_id = k.source_id
WHERE version_from <= as_of_version AND (version_to IS NULL OR version_to > as_of_version)
