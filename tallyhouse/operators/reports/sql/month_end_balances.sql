WITH dated AS (
    SELECT *, date_trunc('month', ledger_date) AS booked_in,
           date_trunc('month', max(ledger_date) OVER (PARTITION BY source_id)) AS last_month
    FROM ledger_content
    WHERE version_to IS NULL AND ledger_date IS NOT NULL
), counted_in AS (
    SELECT *, unnest(generate_series(booked_in, last_month, INTERVAL 1 MONTH)) AS m FROM dated
)
SELECT source_id, ledger_account, ledger_commodity, last_day(m) AS month_end,
       coalesce(sum(ledger_amount) FILTER (booked_in = m), 0)::DECIMAL(24, 2) AS movement,
       coalesce(sum(ledger_amount), 0)::DECIMAL(34, 2) AS balance
FROM counted_in
GROUP BY ALL
