WITH postings AS ({{postings_with_content}}), closed AS (
    SELECT *, version_to AS ledger_version, row_number() OVER (
        PARTITION BY source_id, version_to, body ORDER BY ledger_line, ledger_entry, version_from
    ) AS n
    FROM postings
    WHERE version_to IS NOT NULL
), opened AS (
    SELECT *, version_from AS ledger_version, row_number() OVER (
        PARTITION BY source_id, version_from, body ORDER BY ledger_line, ledger_entry
    ) AS n
    FROM postings
)
SELECT source_id, ledger_version,
       CASE WHEN c.ledger_line IS NULL THEN 'new' WHEN o.ledger_line IS NULL THEN 'removed' ELSE 'moved' END
           AS change_type,
       c.version_from AS old_version_from, c.ledger_line AS old_line, c.ledger_entry AS old_entry,
       o.ledger_line AS new_line, o.ledger_entry AS new_entry,
       coalesce(c.ledger_date, o.ledger_date) AS ledger_date,
       coalesce(c.ledger_account, o.ledger_account) AS ledger_account,
       coalesce(c.ledger_commodity, o.ledger_commodity) AS ledger_commodity,
       coalesce(c.ledger_amount, o.ledger_amount) AS ledger_amount
FROM closed c FULL JOIN opened o USING (source_id, ledger_version, body, n)
