SELECT source_id, ledger_account, ledger_commodity,
       CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
            WHEN age <= 365 THEN '91-365' WHEN age > 365 THEN 'over 365' ELSE 'undated' END AS age_band,
       count(*) AS postings, sum(greatest(ledger_amount, 0))::DECIMAL(24, 2) AS inflow,
       sum(least(ledger_amount, 0))::DECIMAL(24, 2) AS outflow, min(ledger_date) AS oldest_date
FROM (SELECT *, DATE '2024-10-01' - ledger_date AS age FROM ledger_content)
WHERE version_to IS NULL AND starts_with(ledger_account, 'Assets:Bank:') AND ledger_cleared IS NOT TRUE
  AND ledger_virtual IS NOT TRUE
GROUP BY ALL
