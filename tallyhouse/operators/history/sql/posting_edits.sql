WITH fields AS (
    SELECT source_id, version_from, version_to, ledger_line, ledger_entry,
           unnest(['ledger_date', 'ledger_payee', 'ledger_account', 'ledger_commodity', 'ledger_amount',
                   'ledger_cleared', 'ledger_virtual', 'ledger_note', 'ledger_cost', 'ledger_code']) AS field_name,
           unnest([ledger_date::VARCHAR, ledger_payee, ledger_account, ledger_commodity, ledger_amount::VARCHAR,
                   ledger_cleared::VARCHAR, ledger_virtual::VARCHAR, ledger_note, ledger_cost::VARCHAR,
                   ledger_code]) AS field_value
    FROM ledger_content
)
SELECT o.source_id, n.version_from AS ledger_version, o.version_from AS old_version_from, o.ledger_line,
       o.ledger_entry, o.field_name, o.field_value AS old_value, n.field_value AS new_value
FROM fields o
JOIN fields n ON n.source_id = o.source_id AND n.ledger_line = o.ledger_line AND n.ledger_entry = o.ledger_entry
             AND n.version_from = o.version_to AND n.field_name = o.field_name
WHERE o.field_value IS DISTINCT FROM n.field_value
QUALIFY count(*) OVER (PARTITION BY o.source_id, o.version_from, o.ledger_line, o.ledger_entry) <= 2
