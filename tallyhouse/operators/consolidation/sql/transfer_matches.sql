SELECT d.ledger_label AS debit_label, debit_version_from, debit_line, debit_entry,
       c.ledger_label AS credit_label, credit_version_from, credit_line, credit_entry,
       ledger_commodity, amount, days_apart
FROM ({{possible_transfers}})
JOIN ledger_sources d ON d.source_id = debit_source_id
JOIN ledger_sources c ON c.source_id = credit_source_id
QUALIFY row_number() OVER (
    PARTITION BY debit_source_id, debit_version_from, debit_line, debit_entry
    ORDER BY abs(days_apart), credit_label, credit_line, credit_entry, credit_version_from, credit_source_id
) = 1 AND row_number() OVER (
    PARTITION BY credit_source_id, credit_version_from, credit_line, credit_entry
    ORDER BY abs(days_apart), debit_label, debit_line, debit_entry, debit_version_from, debit_source_id
) = 1
