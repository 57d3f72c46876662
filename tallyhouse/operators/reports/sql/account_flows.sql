WITH legs AS (
    SELECT source_id, ledger_line, ledger_account, ledger_cost::DOUBLE AS cost,
           sum(greatest(ledger_cost, 0)) OVER (PARTITION BY source_id, ledger_line) AS debited
    FROM ledger_content
    WHERE version_to IS NULL AND ledger_virtual IS NOT TRUE AND ledger_cost <> 0
)
SELECT source_id, c.ledger_account AS from_account, d.ledger_account AS to_account,
       sum(-c.cost * d.cost / d.debited) AS flow, count(DISTINCT ledger_line) AS transactions
FROM legs c JOIN legs d USING (source_id, ledger_line)
WHERE c.cost < 0 AND d.cost > 0
GROUP BY ALL
