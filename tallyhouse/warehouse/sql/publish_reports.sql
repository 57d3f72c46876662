WITH books AS (
    SELECT * FROM ({{books_after_loads}}) WHERE has_version
),
summary AS (
    SELECT date_trunc('month', ledger_date)::DATE AS ledger_month, sum(ledger_amount) AS ledger_amount
    FROM books
    GROUP BY ledger_label, ledger_month, ledger_account, ledger_commodity, ledger_cleared, ledger_virtual
),
calendar AS (
    SELECT min(ledger_date) - 366 AS first_date, max(ledger_date) + 732 AS last_date
    FROM (SELECT ledger_date FROM ledger_content UNION ALL SELECT ledger_date FROM ({{staged_postings}}))
),
totals AS (
    SELECT 'before' AS stage, * FROM ({{refresh_reports}})
    UNION ALL
    SELECT 'after', 'latest_ledger', count(*), min(ledger_date), max(ledger_date), sum(abs(ledger_amount)) FROM books
    UNION ALL
    SELECT 'after', 'date_dimension', coalesce(last_date - first_date + 1, 0), first_date, last_date, NULL FROM calendar
    UNION ALL
    SELECT 'after', 'monthly_ledger_summary', count(*), min(ledger_month), max(ledger_month), sum(abs(ledger_amount))
    FROM summary
    UNION ALL
    SELECT 'after', 'monthly_ledger_balances', count(*), min(ledger_month), max(ledger_month), sum(abs(ledger_balance))
    FROM ({{load_to_balances}})
)
SELECT stage, report_name, 'published/' || report_name AS location, row_count, first_date, last_date,
       absolute_total::DECIMAL(34, 2) AS absolute_total
FROM totals
