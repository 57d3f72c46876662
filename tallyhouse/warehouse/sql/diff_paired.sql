WITH incoming AS (
    SELECT *, row_number() OVER (PARTITION BY load_id, body, ledger_line ORDER BY ledger_entry) AS on_line
    FROM ({{staged_postings}})
), live AS (
    SELECT *, row_number() OVER (PARTITION BY load_id, body, ledger_line ORDER BY ledger_entry, version_from)
        AS on_line
    FROM ({{postings_facing_loads}})
), incoming_rest AS (
    SELECT *, row_number() OVER (PARTITION BY load_id, body ORDER BY ledger_line, ledger_entry) AS turn
    FROM incoming ANTI JOIN live USING (load_id, body, ledger_line, on_line)
), live_rest AS (
    SELECT *, row_number() OVER (PARTITION BY load_id, body ORDER BY ledger_line, ledger_entry, version_from) AS turn
    FROM live ANTI JOIN incoming USING (load_id, body, ledger_line, on_line)
)
SELECT load_id, 'unmodified' AS status, ledger_line AS new_line, n.ledger_entry AS new_entry,
       version_from AS old_version_from, ledger_line AS old_line, o.ledger_entry AS old_entry,
       n.ledger_account, n.ledger_amount
FROM incoming n JOIN live o USING (load_id, body, ledger_line, on_line)
UNION ALL
SELECT load_id, CASE WHEN o.ledger_line IS NULL THEN 'new' WHEN n.ledger_line IS NULL THEN 'removed' ELSE 'moved' END,
       n.ledger_line, n.ledger_entry, version_from, o.ledger_line, o.ledger_entry,
       coalesce(n.ledger_account, o.ledger_account), coalesce(n.ledger_amount, o.ledger_amount)
FROM incoming_rest n FULL JOIN live_rest o USING (load_id, body, turn)
