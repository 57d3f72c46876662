WITH booked AS (
    SELECT *, regexp_replace(ledger_account, '^(Assets|Liabilities):Transfer:', '') AS other,
           least(ledger_label, other) AS label_a, greatest(ledger_label, other) AS label_b
    FROM ledger_content JOIN ledger_sources USING (source_id)
    WHERE version_to IS NULL AND ledger_amount IS NOT NULL AND other <> ledger_account AND other <> ledger_label
)
SELECT label_a, label_b, ledger_commodity,
       count(*) FILTER (ledger_label = label_a) AS postings_a, count(*) FILTER (ledger_label = label_b) AS postings_b,
       sum(if(ledger_label = label_a, ledger_amount, 0))::DECIMAL(24, 2) AS booked_a,
       sum(if(ledger_label = label_b, ledger_amount, 0))::DECIMAL(24, 2) AS booked_b,
       sum(ledger_amount)::DECIMAL(24, 2) AS difference, sum(ledger_amount) = 0 AS agreed
FROM booked
GROUP BY ALL
