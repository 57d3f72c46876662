-- Every row of the base tables, reduced to its source and the versions that it names.
SELECT 'ledger_sources' AS table_name, source_id, []::BIGINT[] AS named FROM ledger_sources
UNION ALL SELECT 'ledger_versions', source_id, [ledger_version] FROM ledger_versions
UNION ALL SELECT 'ledger_metadata', source_id, [ledger_version] FROM ledger_metadata
UNION ALL SELECT 'ledger_stats', source_id, [ledger_version] FROM ledger_stats
UNION ALL SELECT 'ledger_content', source_id, [version_from, version_to] FROM ledger_content
