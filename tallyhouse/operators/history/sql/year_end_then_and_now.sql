WITH known AS (
    SELECT source_id, y::INT AS balance_year, max(ledger_version) AS known_version
    FROM ledger_versions JOIN range(2019, 2024) t(y) ON timezone('UTC', created_on) < make_date(y + 1, 4, 1)
    GROUP BY ALL
)
SELECT source_id, balance_year, ledger_account, ledger_commodity, known_version,
       sum(if(version_from <= known_version AND (version_to IS NULL OR version_to > known_version),
              ledger_amount, 0))::DECIMAL(24, 2) AS balance_then,
       sum(if(version_to IS NULL, ledger_amount, 0))::DECIMAL(24, 2) AS balance_now
FROM known JOIN ledger_content USING (source_id)
WHERE ledger_date <= make_date(balance_year, 12, 31) AND ledger_amount IS NOT NULL
GROUP BY ALL
HAVING balance_then <> balance_now
