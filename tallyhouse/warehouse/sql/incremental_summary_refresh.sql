WITH early AS (
    SELECT ledger_version FROM ledger_versions WHERE created_on < TIMESTAMPTZ '2024-01-01 00:00:00+00'
), marked AS (
    SELECT *, version_from IN (FROM early) AND (version_to IN (FROM early)) IS NOT TRUE AS was_in,
           version_to IS NULL AS is_in
    FROM ledger_content
), both_times AS (
    SELECT source_id, date_trunc('month', ledger_date)::DATE AS ledger_month, ledger_account, ledger_commodity,
           ledger_cleared, ledger_virtual, count(*) FILTER (is_in) AS postings,
           coalesce(sum(ledger_amount) FILTER (is_in), 0)::DECIMAL(24, 2) AS ledger_amount,
           count(*) FILTER (was_in) AS old_postings, coalesce(sum(ledger_amount) FILTER (was_in), 0) AS old_amount
    FROM marked
    WHERE was_in OR is_in
    GROUP BY ALL
)
SELECT * EXCLUDE (old_postings, old_amount),
       CASE WHEN old_postings = 0 THEN 'inserted' WHEN postings = 0 THEN 'deleted'
            WHEN postings <> old_postings OR ledger_amount <> old_amount THEN 'updated' ELSE 'kept' END AS "action"
FROM both_times
