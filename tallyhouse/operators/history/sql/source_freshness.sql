WITH gaps AS (
    SELECT *, timezone('UTC', created_on)::DATE AS loaded,
           loaded - lag(loaded) OVER (PARTITION BY source_id ORDER BY created_on) AS gap
    FROM ledger_versions
)
SELECT source_id, ledger_label, count(ledger_version) AS versions, max(ledger_version) AS latest_version,
       arg_max(created_on, ledger_version) AS last_loaded,
       (DATE '2024-10-01' - arg_max(loaded, ledger_version))::INT AS days_idle, max(gap)::INT AS longest_gap_days,
       (SELECT count(DISTINCT load_id) FROM load_requests r WHERE r.ledger_label = s.ledger_label) AS waiting_loads
FROM ledger_sources s LEFT JOIN gaps USING (source_id)
GROUP BY source_id, ledger_label
