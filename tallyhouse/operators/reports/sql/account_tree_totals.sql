WITH paths AS (
    SELECT *, string_split(ledger_account, ':') AS parts FROM ledger_content
    WHERE version_to IS NULL AND ledger_account IS NOT NULL AND ledger_amount IS NOT NULL
), nodes AS (
    SELECT *, unnest(generate_series(1, len(parts))) AS n FROM paths
)
SELECT source_id, array_to_string(parts[1:n], ':') AS account_node, ledger_commodity, n::INT AS depth,
       sum(if(n = len(parts), ledger_amount, 0))::DECIMAL(24, 2) AS own_amount,
       sum(ledger_amount)::DECIMAL(24, 2) AS total_amount, count(*) AS postings
FROM nodes
GROUP BY ALL
