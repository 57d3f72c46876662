SELECT ledger_date, ledger_payee, ledger_account, ledger_commodity, ledger_amount, ledger_cleared, ledger_virtual,
       ledger_note, ledger_cost, ledger_code, list_sort(list(DISTINCT ledger_label)) AS labels,
       count(DISTINCT ledger_label) AS label_count, count(*) AS copies
FROM ledger_content JOIN ledger_sources USING (source_id)
WHERE version_to IS NULL
GROUP BY ALL
HAVING label_count > 1
