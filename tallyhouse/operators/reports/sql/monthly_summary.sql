SELECT ledger_label, date_trunc('month', ledger_date)::DATE AS ledger_month, ledger_account, ledger_commodity,
       sum(ledger_amount)::DECIMAL(24, 2) AS ledger_amount, ledger_cleared, ledger_virtual
FROM ({{latest_ledger}})
GROUP BY ALL
