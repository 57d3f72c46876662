SELECT load_id, ledger_label, filename, csv_text IS NOT NULL AS found,
       len(string_split(csv_text, chr(10))) - 1 AS file_lines, strlen(csv_text) AS file_bytes
FROM (SELECT DISTINCT * FROM load_requests WHERE input_kind = 'csv') LEFT JOIN export_files USING (load_id)
