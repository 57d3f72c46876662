WITH newest AS (
    SELECT * FROM ledger_versions
    QUALIFY ledger_version = max(ledger_version) OVER (PARTITION BY source_id)
)
SELECT ledger_label, created_on, ledger_version, c.* EXCLUDE (source_id, version_from, version_to)
FROM ledger_content c
JOIN ledger_sources s ON s.source_id = c.source_id
JOIN newest n ON n.source_id = c.source_id
WHERE version_to IS NULL
