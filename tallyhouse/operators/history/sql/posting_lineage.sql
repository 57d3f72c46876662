WITH RECURSIVE sound AS (
    SELECT * FROM ledger_content WHERE version_to IS NULL OR version_to > version_from
), moved AS (
    WITH ledger_content AS (FROM sound)
    SELECT * FROM ({{version_change_feed}}) WHERE change_type = 'moved'
), edited AS (
    WITH ledger_content AS (FROM sound)
    SELECT source_id, ledger_version, old_version_from, ledger_line AS old_line, ledger_entry AS old_entry,
           ledger_line AS new_line, ledger_entry AS new_entry
    FROM ({{posting_edits}})
), links AS (
    SELECT source_id, ledger_version, new_line, new_entry, old_version_from, old_line, old_entry, 1 AS is_move
    FROM moved
    UNION ALL
    SELECT source_id, ledger_version, new_line, new_entry, max(old_version_from), old_line, old_entry, 0
    FROM edited
    ANTI JOIN moved a USING (source_id, ledger_version, new_line, new_entry)
    ANTI JOIN moved b USING (source_id, old_version_from, old_line, old_entry)
    GROUP BY ALL
), walk AS (
    SELECT source_id, version_from, ledger_line, ledger_entry, version_from AS origin_version,
           ledger_line AS origin_line, ledger_entry AS origin_entry, 0 AS moves, 0 AS edits
    FROM sound
    WHERE version_to IS NULL
    UNION ALL
    SELECT w.source_id, version_from, ledger_line, ledger_entry, old_version_from, old_line, old_entry,
           moves + is_move, edits + 1 - is_move
    FROM walk w
    JOIN links l ON l.source_id = w.source_id AND ledger_version = origin_version AND new_line = origin_line
                AND new_entry = origin_entry
)
SELECT w.* EXCLUDE (moves, edits), o.ledger_account AS origin_account, o.ledger_amount AS origin_amount, moves, edits
FROM walk w
JOIN sound o ON o.source_id = w.source_id AND o.version_from = origin_version AND o.ledger_line = origin_line
            AND o.ledger_entry = origin_entry
QUALIFY moves + edits
        = max(moves + edits) OVER (PARTITION BY w.source_id, w.version_from, w.ledger_line, w.ledger_entry)
