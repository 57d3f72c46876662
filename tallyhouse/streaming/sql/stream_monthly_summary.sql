SELECT ledger_label, date_trunc('month', ledger_date)::DATE AS ledger_month, ledger_account, ledger_commodity,
       ledger_cleared, ledger_virtual, count(*) AS postings, sum(ledger_amount)::DECIMAL(24, 2) AS ledger_amount
FROM ({{latest_ledger}})
GROUP BY ALL
