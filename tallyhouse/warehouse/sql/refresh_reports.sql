SELECT 'latest_ledger' AS report_name, count(*) AS row_count, min(ledger_date) AS first_date,
       max(ledger_date) AS last_date, sum(abs(ledger_amount))::DECIMAL(34, 2) AS absolute_total
FROM ({{latest_ledger}})
UNION ALL
SELECT 'date_dimension', count(*), min("date"), max("date"), NULL FROM ({{date_dimension}})
UNION ALL
SELECT 'monthly_ledger_summary', count(*), min(ledger_month), max(ledger_month),
       sum(abs(ledger_amount))::DECIMAL(34, 2)
FROM ({{monthly_summary}})
UNION ALL
SELECT 'monthly_ledger_balances', count(*), min(ledger_month), max(ledger_month),
       sum(abs(ledger_balance))::DECIMAL(34, 2)
FROM ({{monthly_balances}})
