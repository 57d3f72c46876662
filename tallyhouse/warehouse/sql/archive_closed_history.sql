SELECT c.source_id, year(timezone('UTC', created_on))::INT AS archive_year, count(*) AS row_count,
       sum(greatest(ledger_amount, 0))::DECIMAL(24, 2) AS debits
FROM ledger_content c
LEFT JOIN ledger_versions ON ledger_version = version_to AND created_on < TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY ALL
