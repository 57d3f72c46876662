-- Each staged row once, with its typed values and the names of its bad fields.
WITH bare AS (
    SELECT DISTINCT *, trim(trim(tx_amount, '$'), ' ') AS amount, trim(trim(tx_cost, '$'), ' ') AS cost,
           lower(trim(tx_cleared, ' ')) AS cleared, lower(trim(tx_virtual, ' ')) AS virtual_flag
    FROM register_rows
), typed AS (
    SELECT *,
           if(regexp_full_match(tx_line, ' *[0-9]{1,18} *'), try_cast(tx_line AS BIGINT), NULL) AS ledger_line,
           if(regexp_full_match(tx_date, ' *[0-9]{4}(/[0-9]{2}/|-[0-9]{2}-)[0-9]{2} *')
                  AND NOT starts_with(trim(tx_date, ' '), '0000'),
              try_cast(replace(tx_date, '/', '-') AS DATE), NULL) AS ledger_date,
           if(regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(amount AS DECIMAL(14, 2)), NULL)
               AS ledger_amount,
           if(regexp_full_match(cost, '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(cost AS DECIMAL(14, 2)), NULL)
               AS ledger_cost,
           CASE WHEN cleared IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                WHEN cleared IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS ledger_cleared,
           CASE WHEN virtual_flag IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                WHEN virtual_flag IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS ledger_virtual
    FROM bare
)
SELECT *, list_distinct([
    if(ledger_line IS NULL, 'tx_line', NULL),
    if(ledger_date IS NULL AND tx_date IS NOT NULL, 'tx_date', NULL),
    if(ledger_amount IS NULL AND tx_amount IS NOT NULL, 'tx_amount', NULL),
    if(ledger_cleared IS NULL AND tx_cleared IS NOT NULL, 'tx_cleared', NULL),
    if(ledger_virtual IS NULL AND tx_virtual IS NOT NULL, 'tx_virtual', NULL),
    if(ledger_cost IS NULL AND tx_cost IS NOT NULL, 'tx_cost', NULL)
]) AS bad_fields
FROM typed
