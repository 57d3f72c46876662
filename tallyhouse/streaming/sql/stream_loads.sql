SELECT ledger_label, ledger_line, ledger_date, ledger_payee, ledger_account, ledger_commodity, ledger_amount,
       ledger_cleared, ledger_virtual, ledger_note, ledger_cost, ledger_code, count(*) AS copies
FROM ({{books_after_loads}})
GROUP BY ALL
