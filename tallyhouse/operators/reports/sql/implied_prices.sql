SELECT ledger_commodity, ledger_date AS price_date,
       sum(abs(ledger_cost))::DOUBLE / sum(abs(ledger_amount))::DOUBLE AS price, count(*) AS postings
FROM ledger_content
WHERE version_to IS NULL AND ledger_virtual IS NOT TRUE AND ledger_date IS NOT NULL AND ledger_commodity <> '$'
  AND ledger_amount <> 0 AND sign(ledger_amount) = sign(ledger_cost) AND ledger_amount <> ledger_cost
GROUP BY ALL
