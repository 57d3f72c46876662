WITH RECURSIVE sizes AS (
    SELECT source_id, count(DISTINCT body) AS contents
    FROM ({{postings_with_content}})
    WHERE version_to IS NULL
    GROUP BY ALL
), links AS (
    SELECT unnest([source_a, source_b]) AS here, unnest([source_b, source_a]) AS there
    FROM ({{source_overlap}})
    WHERE containment >= 0.5
), reach AS (
    SELECT source_id, source_id AS reached FROM sizes
    UNION
    SELECT source_id, there FROM reach JOIN links ON here = reached
), clustered AS (
    SELECT source_id, contents, min(reached) AS cluster_id, count(*) AS cluster_size
    FROM reach JOIN sizes USING (source_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY contents DESC, source_id) = 1 AS is_fullest
FROM clustered
