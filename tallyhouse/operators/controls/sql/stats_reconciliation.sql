WITH totals AS (
    SELECT ledger_version, v.source_id,
           [count(c.source_id), count(DISTINCT ledger_account),
            coalesce(sum(ledger_amount) FILTER (ledger_amount > 0), 0),
            coalesce(sum(ledger_amount) FILTER (ledger_amount < 0), 0)]::DECIMAL(24, 2)[] AS figures
    FROM ledger_versions v
    LEFT JOIN ledger_content c ON c.source_id = v.source_id AND version_from <= ledger_version
                              AND coalesce(version_to > ledger_version, true)
    WHERE v.source_id IS NOT NULL
    GROUP BY ALL
), labelled AS (
    SELECT ledger_version, source_id, unnest(figures) AS recomputed,
           unnest(['batch lines', 'batch unique accounts', 'batch sum of debits', 'batch sum of credits'])
               AS stats_label
    FROM totals
)
SELECT ledger_version, stats_label, l.source_id, stats_value AS recorded, recomputed
FROM labelled l LEFT JOIN ledger_stats USING (ledger_version, stats_label)
WHERE stats_value IS NULL OR abs(stats_value - recomputed) > 0.50
