SELECT 'ledger_sources' AS table_name, 3 AS column_count, count(*) AS row_count FROM ledger_sources
UNION ALL SELECT 'ledger_versions', 3, count(*) FROM ledger_versions
UNION ALL SELECT 'ledger_metadata', 4, count(*) FROM ledger_metadata
UNION ALL SELECT 'ledger_stats', 4, count(*) FROM ledger_stats
UNION ALL SELECT 'ledger_content', 15, count(*) FROM ledger_content
UNION ALL VALUES ('latest_ledger', 15, 0), ('date_dimension', 22, 0), ('monthly_ledger_summary', 7, 0),
                 ('monthly_ledger_balances', 7, 0)
