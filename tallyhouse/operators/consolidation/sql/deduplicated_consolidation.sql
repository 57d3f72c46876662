WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, body) AS n
    FROM ({{postings_with_content}})
    WHERE version_to IS NULL
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY body, n) = 1 AS kept FROM copies
)
SELECT date_trunc('month', ledger_date)::DATE AS ledger_month, ledger_account, ledger_commodity,
       count(*) AS gross_postings, coalesce(sum(ledger_amount), 0)::DECIMAL(34, 2) AS gross_amount,
       count(*) FILTER (kept) AS kept_postings,
       coalesce(sum(ledger_amount) FILTER (kept), 0)::DECIMAL(34, 2) AS kept_amount
FROM marked
GROUP BY ALL
