SELECT ledger_label, ledger_month, ledger_account, ledger_commodity, ledger_cleared, ledger_virtual,
       (sum(ledger_amount) OVER to_date)::DECIMAL(34, 2) AS ledger_balance
FROM ({{monthly_summary}})
WINDOW to_date AS (PARTITION BY ledger_label, ledger_account ORDER BY ledger_month NULLS LAST)
