WITH membership AS (
    SELECT ancestor_label AS group_label, ledger_label FROM ({{org_hierarchy}})
), inside AS (
    SELECT group_label, true AS is_inside,
           unnest(['Assets:Transfer:' || ledger_label, 'Liabilities:Transfer:' || ledger_label]) AS ledger_account
    FROM membership
)
SELECT group_label, split_part(ledger_account, ':', 1) AS account_root, ledger_commodity,
       count(DISTINCT source_id) AS members, sum(ledger_amount)::DECIMAL(34, 2) AS gross,
       sum(if(is_inside, ledger_amount, 0))::DECIMAL(34, 2) AS eliminated,
       sum(if(is_inside, 0, ledger_amount))::DECIMAL(34, 2) AS consolidated
FROM membership
JOIN ledger_sources USING (ledger_label)
JOIN ledger_content USING (source_id)
LEFT JOIN inside USING (group_label, ledger_account)
WHERE version_to IS NULL AND ledger_account IS NOT NULL AND ledger_amount IS NOT NULL AND ledger_virtual IS NOT TRUE
GROUP BY ALL
