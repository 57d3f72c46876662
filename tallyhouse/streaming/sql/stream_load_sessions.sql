WITH marked AS (
    SELECT *, coalesce(requested_at - lag(requested_at) OVER (PARTITION BY username ORDER BY requested_at)
                       > INTERVAL 30 MINUTE, true) AS begins
    FROM (SELECT DISTINCT * FROM load_requests WHERE username IS NOT NULL)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY username ORDER BY requested_at) AS n FROM marked
)
SELECT username, min(requested_at) AS first_request, max(requested_at) AS last_request, count(*) AS requests,
       count(DISTINCT ledger_label) AS labels
FROM numbered
GROUP BY username, n
