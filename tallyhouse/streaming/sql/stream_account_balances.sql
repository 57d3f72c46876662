WITH effects AS (
    SELECT source_id, ledger_account, ledger_commodity, unnest([version_from, version_to]) AS ledger_version,
           unnest([ledger_amount, -ledger_amount]) AS effect
    FROM ledger_content
), changes AS (
    SELECT * EXCLUDE (effect), sum(effect)::DECIMAL(24, 2) AS net_change
    FROM effects
    WHERE ledger_version IS NOT NULL
    GROUP BY ALL
    HAVING net_change <> 0
), balances AS (
    SELECT *, (sum(net_change) OVER (PARTITION BY source_id, ledger_account, ledger_commodity ORDER BY ledger_version)
              )::DECIMAL(34, 2) AS balance
    FROM changes
)
SELECT *, balance < 0 AND balance - net_change >= 0 AS turned_negative FROM balances
