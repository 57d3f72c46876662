WITH windows AS (
    SELECT *, timezone('UTC', requested_at)::DATE - unnest(range(7))::INT AS first_day FROM load_requests
)
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start, input_kind,
       timezone('UTC', (first_day + 7)::TIMESTAMP) AS window_end,
       count(DISTINCT load_id) AS requests, count(DISTINCT ledger_label) AS labels
FROM windows
GROUP BY ALL
