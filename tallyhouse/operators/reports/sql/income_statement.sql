WITH quarters AS (
    SELECT source_id, ledger_commodity, date_trunc('quarter', ledger_date)::DATE AS quarter_start,
           sum(if(root = 'Income', -ledger_amount, 0))::DECIMAL(24, 2) AS income,
           sum(if(root = 'Expenses', ledger_amount, 0))::DECIMAL(24, 2) AS expenses,
           sum(-ledger_amount)::DECIMAL(24, 2) AS surplus
    FROM (SELECT *, split_part(ledger_account, ':', 1) AS root FROM ledger_content)
    WHERE version_to IS NULL AND ledger_date IS NOT NULL AND ledger_amount IS NOT NULL
      AND ledger_virtual IS NOT TRUE AND root IN ('Income', 'Expenses')
    GROUP BY ALL
)
SELECT q.*, (sum(q.surplus) OVER this_year)::DECIMAL(34, 2) AS year_to_date, b.surplus AS surplus_year_before
FROM quarters q
LEFT JOIN quarters b ON b.source_id = q.source_id AND b.ledger_commodity IS NOT DISTINCT FROM q.ledger_commodity
                    AND b.quarter_start = q.quarter_start - INTERVAL 1 YEAR
WINDOW this_year AS (PARTITION BY q.source_id, q.ledger_commodity, year(q.quarter_start) ORDER BY q.quarter_start)
