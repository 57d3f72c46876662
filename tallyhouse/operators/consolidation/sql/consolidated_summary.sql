SELECT grouping(ledger_label) = 1 AS all_sources, ledger_label, date_trunc('month', ledger_date)::DATE AS ledger_month,
       ledger_account, ledger_commodity, sum(ledger_amount)::DECIMAL(34, 2) AS ledger_amount,
       count(DISTINCT source_id) AS sources
FROM ledger_content JOIN ledger_sources USING (source_id)
WHERE version_to IS NULL
GROUP BY ROLLUP (ledger_label), ledger_month, ledger_account, ledger_commodity
