WITH postings AS (
    SELECT * FROM ({{postings_with_content}}) WHERE version_to IS NULL OR version_to > version_from
), beginnings AS (
    SELECT DISTINCT source_id, body, version_from AS spell_from
    FROM postings p
    WHERE NOT EXISTS (
        SELECT 1 FROM postings e
        WHERE e.source_id = p.source_id AND e.body = p.body AND e.version_from < p.version_from
          AND (e.version_to IS NULL OR e.version_to >= p.version_from)
    )
), spells AS (
    SELECT *, (row_number() OVER (PARTITION BY source_id, body ORDER BY spell_from))::INT AS spell_no
    FROM beginnings
)
SELECT p.* EXCLUDE (version_from, version_to, ledger_line, ledger_entry, body), spell_no, spell_from,
       if(count(version_to) = count(*), max(version_to), NULL) AS spell_to, count(*) AS stored_rows
FROM postings p ASOF JOIN spells s ON s.source_id = p.source_id AND s.body = p.body AND spell_from <= version_from
GROUP BY ALL
