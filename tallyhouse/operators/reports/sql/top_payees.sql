WITH payees AS (
    SELECT source_id, year(ledger_date)::INT AS "year", ledger_payee,
           sum(ledger_amount)::DECIMAL(24, 2) AS spent, count(*) AS postings
    FROM ledger_content
    WHERE version_to IS NULL AND ledger_commodity = '$' AND starts_with(ledger_account, 'Expenses:')
      AND ledger_virtual IS NOT TRUE AND ledger_date IS NOT NULL AND ledger_amount IS NOT NULL
      AND ledger_payee <> ''
    GROUP BY ALL
)
SELECT source_id, "year",
       (row_number() OVER (PARTITION BY source_id, "year" ORDER BY spent DESC, ledger_payee))::INT AS payee_rank,
       ledger_payee, spent, postings, spent::DOUBLE / sum(spent) OVER (PARTITION BY source_id, "year") AS share
FROM payees
WHERE spent > 0
QUALIFY payee_rank <= 5
