SELECT source_id,
       row_number() OVER (PARTITION BY source_id ORDER BY ledger_line, ledger_entry, version_from) AS record_no,
       array_to_string([
           '"' || replace(regexp_replace(coalesce(field, ''), '\r\n|\r|\n', '\\n', 'g'), '"', '""') || '"'
           FOR field IN [ledger_line::VARCHAR, strftime(ledger_date, '%Y/%m/%d'), ledger_payee, ledger_account,
                         ledger_commodity, ledger_amount::VARCHAR, ledger_cleared::VARCHAR,
                         ledger_virtual::VARCHAR, ledger_note, '$' || ledger_cost::VARCHAR, ledger_code]
       ], ',') AS csv_line
FROM ledger_content
WHERE version_to IS NULL
