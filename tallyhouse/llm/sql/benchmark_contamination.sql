-- The documents that hold at least three quarters of the five-word shingles of a benchmark item.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT side, id, md5(text) AS digest, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
),
shingles AS (
    SELECT DISTINCT side, id, digest, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda start: array_to_string(words[start:start + 4], ' ')
    )) AS shingle
    FROM split
    WHERE len(words) > 0
),
items AS (
    SELECT *, count(*) OVER (PARTITION BY id, digest) AS size FROM shingles WHERE side = 'item'
),
leaks AS (
    SELECT shingles.id AS doc_id, items.id AS item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE shingles.side = 'document'
    GROUP BY shingles.id, items.id, items.digest, size
    HAVING 100 * count(*) >= 75 * size
)
SELECT
    doc_id,
    count(containment) > 0 AS contaminated,
    count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id,
    max(containment) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
