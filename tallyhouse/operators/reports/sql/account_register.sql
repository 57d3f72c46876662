SELECT source_id, version_from, ledger_line, ledger_entry, ledger_date, ledger_account, ledger_commodity,
       ledger_amount, row_number() OVER in_order AS statement_no,
       (sum(coalesce(ledger_amount, 0)) OVER in_order)::DECIMAL(24, 2) AS running_balance
FROM ledger_content
WHERE version_to IS NULL
WINDOW in_order AS (
    PARTITION BY source_id, ledger_account, ledger_commodity
    ORDER BY ledger_date NULLS LAST, ledger_line, ledger_entry, version_from
)
