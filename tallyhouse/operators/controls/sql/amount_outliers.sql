WITH payments AS (
    SELECT *, quantile_disc(ledger_amount, 0.5) OVER series AS median_amount, count(*) OVER series AS group_size
    FROM ledger_content
    WHERE version_to IS NULL AND starts_with(ledger_account, 'Expenses:') AND ledger_amount > 0
      AND ledger_virtual IS NOT TRUE
    WINDOW series AS (PARTITION BY source_id, ledger_account, ledger_commodity)
)
SELECT source_id, version_from, ledger_line, ledger_entry, ledger_account, ledger_amount, median_amount,
       (quantile_disc(abs(ledger_amount - median_amount), 0.5)
           OVER (PARTITION BY source_id, ledger_account, ledger_commodity))::DECIMAL(14, 2) AS median_deviation,
       group_size
FROM payments
QUALIFY group_size >= 5 AND median_deviation > 0 AND ledger_amount - median_amount > 10 * median_deviation
