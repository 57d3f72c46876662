-- Every debit with every credit that could be its other side.
WITH legs AS (
    SELECT * FROM ledger_content WHERE version_to IS NULL AND contains(ledger_account, ':Transfer:')
)
SELECT d.source_id AS debit_source_id, d.version_from AS debit_version_from, d.ledger_line AS debit_line,
       d.ledger_entry AS debit_entry, c.source_id AS credit_source_id, c.version_from AS credit_version_from,
       c.ledger_line AS credit_line, c.ledger_entry AS credit_entry, d.ledger_commodity, d.ledger_amount AS amount,
       (c.ledger_date - d.ledger_date)::INT AS days_apart
FROM legs d JOIN legs c ON c.ledger_commodity = d.ledger_commodity AND c.ledger_amount = -d.ledger_amount
WHERE d.ledger_amount > 0 AND c.source_id <> d.source_id AND abs(c.ledger_date - d.ledger_date) <= 3
