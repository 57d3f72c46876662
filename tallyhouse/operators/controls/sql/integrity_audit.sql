WITH checked AS (
    SELECT 'ledger_sources' AS table_name, source_id, [source_id::VARCHAR] AS row_key, []::BIGINT[] AS named,
           source_id IS NULL OR ledger_label IS NULL OR first_loaded IS NULL AS incomplete
    FROM ledger_sources
    UNION ALL
    SELECT 'ledger_versions', source_id, [ledger_version::VARCHAR], [], ledger_version IS NULL OR created_on IS NULL
    FROM ledger_versions
    UNION ALL
    SELECT 'ledger_metadata', source_id, [ledger_version::VARCHAR, metadata_label], [ledger_version],
           ledger_version IS NULL OR metadata_label IS NULL
    FROM ledger_metadata
    UNION ALL
    SELECT 'ledger_stats', source_id, [ledger_version::VARCHAR, stats_label], [ledger_version],
           ledger_version IS NULL OR stats_label IS NULL
    FROM ledger_stats
    UNION ALL
    SELECT 'ledger_content', source_id, [source_id, version_from, ledger_line, ledger_entry]::VARCHAR[],
           [version_from, version_to],
           source_id IS NULL OR version_from IS NULL OR ledger_line IS NULL OR ledger_entry IS NULL
    FROM ledger_content
), counts AS (
    SELECT table_name,
           count(*) - count(DISTINCT row_key) AS primary_key,
           count(*) FILTER (incomplete) AS not_null,
           (SELECT count(*) - count(DISTINCT ledger_label) FROM ledger_sources) AS unique_label,
           count(*) FILTER (c.source_id IS NULL) AS source_given,
           count(c.source_id) - count(s.source_id) AS source_exists,
           count(*) FILTER ((named[1] IS NOT NULL AND a.ledger_version IS NULL)
                            OR (named[2] IS NOT NULL AND b.ledger_version IS NULL)) AS version_exists,
           count(*) FILTER (a.source_id <> c.source_id OR b.source_id <> c.source_id) AS version_owner,
           count(*) FILTER (named[2] <= named[1]) AS version_order
    FROM checked c
    LEFT JOIN ledger_sources s ON s.source_id = c.source_id
    LEFT JOIN ledger_versions a ON a.ledger_version = named[1]
    LEFT JOIN ledger_versions b ON b.ledger_version = named[2]
    GROUP BY table_name
), rules AS (
    SELECT table_name, unnest(['primary_key', 'not_null'] || own_rules) AS rule_name
    FROM (VALUES
        ('ledger_sources', ['unique_label']),
        ('ledger_versions', ['source_exists', 'source_given']),
        ('ledger_metadata', ['source_exists', 'source_given', 'version_exists', 'version_owner']),
        ('ledger_stats', ['source_exists', 'source_given', 'version_exists', 'version_owner']),
        ('ledger_content', ['source_exists', 'version_exists', 'version_owner', 'version_order'])
    ) t(table_name, own_rules)
)
SELECT table_name, rule_name, coalesce(violations, 0) AS violations
FROM rules
LEFT JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME rule_name VALUE violations)
    USING (table_name, rule_name)
