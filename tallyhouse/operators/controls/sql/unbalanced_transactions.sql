SELECT source_id, ledger_line, min(ledger_date) AS first_date, count(*) AS postings,
       count(*) - count(ledger_cost) AS missing_costs, coalesce(sum(ledger_cost), 0)::DECIMAL(24, 2) AS imbalance
FROM ledger_content
WHERE version_to IS NULL AND ledger_virtual IS NOT TRUE
GROUP BY ALL
HAVING imbalance <> 0 OR missing_costs > 0
