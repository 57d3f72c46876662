SELECT load_id, ledger_line, row_number() OVER (PARTITION BY load_id ORDER BY row_pos) AS ledger_entry,
       ledger_date, tx_payee AS ledger_payee, tx_account AS ledger_account, tx_commodity AS ledger_commodity,
       ledger_amount, ledger_cleared, ledger_virtual, tx_note AS ledger_note, ledger_cost, tx_code AS ledger_code
FROM ({{checked_register_rows}})
QUALIFY max(len(bad_fields)) OVER (PARTITION BY load_id) = 0
