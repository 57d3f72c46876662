WITH incoming AS ({{staged_postings}}), live AS ({{postings_facing_loads}}), known AS (
    SELECT load_id, body, list(ledger_line) AS lines FROM live GROUP BY ALL
)
SELECT load_id,
       CASE WHEN lines IS NULL THEN 'new' WHEN list_contains(lines, ledger_line) THEN 'unmodified' ELSE 'moved' END
           AS status,
       ledger_line AS new_line, ledger_entry AS new_entry,
       if(list_contains(lines, ledger_line), ledger_line, list_min(lines)) AS old_line, ledger_account, ledger_amount
FROM incoming LEFT JOIN known USING (load_id, body)
UNION ALL
SELECT load_id, 'removed', NULL, NULL, ledger_line, ledger_account, ledger_amount
FROM live ANTI JOIN incoming USING (load_id, body)
