WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source_id) AS size
    FROM (SELECT DISTINCT source_id, body FROM ({{postings_with_content}}) WHERE version_to IS NULL)
)
SELECT a.source_id AS source_a, b.source_id AS source_b, count(*) AS shared, a.size AS size_a, b.size AS size_b,
       count(*) / (a.size + b.size - count(*)) AS jaccard, count(*) / least(a.size, b.size) AS containment
FROM held a JOIN held b ON a.body = b.body AND a.source_id < b.source_id
GROUP BY a.source_id, b.source_id, a.size, b.size
