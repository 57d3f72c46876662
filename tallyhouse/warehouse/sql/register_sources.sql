SELECT source_id, ledger_label, first_loaded FROM ledger_sources
UNION ALL
SELECT (SELECT coalesce(max(source_id), 0) FROM ledger_sources) + row_number() OVER (ORDER BY min(load_id)),
       ledger_label, arg_min(requested_at, load_id)
FROM load_requests ANTI JOIN ledger_sources USING (ledger_label)
GROUP BY ledger_label
