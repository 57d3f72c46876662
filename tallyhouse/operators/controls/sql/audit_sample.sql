WITH laid_out AS (
    SELECT source_id, version_from, ledger_line, ledger_entry, ledger_account, ledger_amount,
           (sum(ledger_amount) OVER (PARTITION BY source_id ORDER BY ledger_line, ledger_entry, version_from)
           )::DECIMAL(24, 2) AS running_total
    FROM ledger_content
    WHERE version_to IS NULL AND ledger_commodity = '$' AND starts_with(ledger_account, 'Expenses:')
      AND ledger_amount > 0 AND ledger_virtual IS NOT TRUE
)
SELECT *, ((running_total + 2500) * 100)::BIGINT // 500000
          - ((running_total - ledger_amount + 2500) * 100)::BIGINT // 500000 AS hits
FROM laid_out
WHERE hits > 0
