WITH dated AS (
    SELECT ledger_label, ledger_account, ledger_commodity, ledger_amount,
           if(year_end_month BETWEEN 1 AND 12, year_end_month, 12) AS ends_in,
           year(ledger_date + to_months(12 - ends_in)) AS booked_in
    FROM ledger_content JOIN ledger_sources USING (source_id) LEFT JOIN org_units USING (ledger_label)
    WHERE version_to IS NULL AND ledger_date IS NOT NULL
), counted_in AS (
    SELECT *, unnest(generate_series(booked_in, last_year)) AS y
    FROM (SELECT *, max(booked_in) OVER (PARTITION BY ledger_label) AS last_year FROM dated)
)
SELECT ledger_label, ledger_account, ledger_commodity, y::INT AS fiscal_year,
       last_day(make_date(y, ends_in, 1)) AS year_end,
       coalesce(sum(ledger_amount) FILTER (booked_in < y), 0)::DECIMAL(34, 2) AS opening_balance,
       coalesce(sum(ledger_amount) FILTER (booked_in = y), 0)::DECIMAL(24, 2) AS movement,
       coalesce(sum(ledger_amount), 0)::DECIMAL(34, 2) AS closing_balance
FROM counted_in
GROUP BY ALL
