WITH spending AS (
    SELECT ledger_date, ledger_amount FROM ledger_content
    WHERE version_to IS NULL AND ledger_commodity = '$' AND ledger_amount IS NOT NULL
      AND ledger_virtual IS NOT TRUE AND starts_with(ledger_account, 'Expenses:')
)
SELECT "year", period, weekend, americanholiday, count(DISTINCT "date") AS calendar_days,
       count(DISTINCT ledger_date) AS active_days, count(ledger_date) AS postings,
       coalesce(sum(ledger_amount), 0)::DECIMAL(24, 2) AS spent
FROM ({{date_dimension}}) LEFT JOIN spending ON ledger_date = "date"
GROUP BY ALL
