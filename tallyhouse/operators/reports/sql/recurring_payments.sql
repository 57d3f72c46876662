WITH payments AS (
    SELECT source_id, ledger_payee, ledger_account, ledger_commodity, ledger_amount,
           date_trunc('month', ledger_date)::DATE AS m
    FROM ledger_content
    WHERE version_to IS NULL AND starts_with(ledger_account, 'Expenses:') AND ledger_amount > 0
      AND ledger_virtual IS NOT TRUE AND ledger_date IS NOT NULL AND ledger_payee IS NOT NULL
      AND ledger_commodity IS NOT NULL
), runs AS (
    SELECT *, year(m) * 12 + month(m) - dense_rank() OVER (
        PARTITION BY source_id, ledger_payee, ledger_account, ledger_commodity, ledger_amount ORDER BY m
    ) AS run
    FROM payments
)
SELECT source_id, ledger_payee, ledger_account, ledger_commodity, ledger_amount,
       min(m) AS first_month, max(m) AS last_month, count(DISTINCT m)::INT AS "months", count(*) AS postings
FROM runs
GROUP BY source_id, ledger_payee, ledger_account, ledger_commodity, ledger_amount, run
HAVING count(DISTINCT m) >= 3
