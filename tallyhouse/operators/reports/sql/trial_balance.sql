SELECT source_id, ledger_account, ledger_commodity,
       sum(greatest(ledger_amount, 0))::DECIMAL(24, 2) AS debits,
       sum(least(ledger_amount, 0))::DECIMAL(24, 2) AS credits,
       sum(ledger_amount)::DECIMAL(24, 2) AS balance,
       sum(if(ledger_cleared, ledger_amount, 0))::DECIMAL(24, 2) AS cleared_balance
FROM ledger_content
WHERE version_to IS NULL AND ledger_date <= DATE '2024-06-30' AND ledger_amount IS NOT NULL
  AND ledger_virtual IS NOT TRUE
GROUP BY ALL
