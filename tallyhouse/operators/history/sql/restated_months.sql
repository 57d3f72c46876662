WITH versions AS (
    SELECT *, lag(timezone('UTC', created_on)) OVER (PARTITION BY source_id ORDER BY ledger_version) AS previous
    FROM ledger_versions
)
SELECT ledger_version, date_trunc('month', ledger_date)::DATE AS ledger_month, ledger_account, ledger_commodity,
       source_id,
       sum(if(version_from = ledger_version, ledger_amount, 0)
           - if(version_to = ledger_version, ledger_amount, 0))::DECIMAL(24, 2) AS restated_by
FROM versions JOIN ledger_content USING (source_id)
WHERE ledger_date < date_trunc('month', previous) AND ledger_amount IS NOT NULL
GROUP BY ALL
HAVING restated_by <> 0
