WITH summary AS (
    SELECT ledger_label, date_trunc('month', ledger_date)::DATE AS ledger_month, ledger_account, ledger_commodity,
           ledger_cleared, ledger_virtual, sum(ledger_amount) AS moved
    FROM ({{books_after_loads}})
    WHERE has_version
    GROUP BY ALL
)
SELECT * EXCLUDE (moved), (sum(moved) OVER to_date)::DECIMAL(34, 2) AS ledger_balance
FROM summary
WINDOW to_date AS (PARTITION BY ledger_label, ledger_account ORDER BY ledger_month NULLS LAST)
