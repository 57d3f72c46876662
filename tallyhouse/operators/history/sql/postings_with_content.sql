-- Stored postings, with their ten content columns also packed into one value that compares nulls as equal.
SELECT *, to_json([ledger_date::VARCHAR, ledger_payee, ledger_account, ledger_commodity, ledger_amount::VARCHAR,
                   ledger_cleared::VARCHAR, ledger_virtual::VARCHAR, ledger_note, ledger_cost::VARCHAR,
                   ledger_code])::VARCHAR AS body
FROM ledger_content
