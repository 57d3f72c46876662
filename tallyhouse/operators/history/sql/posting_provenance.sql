WITH loads AS (
    SELECT ledger_version,
           max(metadata_value) FILTER (metadata_label = 'load date') AS load_date,
           max(metadata_value) FILTER (metadata_label = 'hostname') AS hostname,
           max(metadata_value) FILTER (metadata_label = 'user') AS username,
           max(metadata_value) FILTER (metadata_label = 'filename') AS filename,
           max(metadata_value) FILTER (metadata_label = 'label') AS load_label
    FROM ledger_metadata
    GROUP BY ALL
)
SELECT c.source_id, version_from, ledger_line, ledger_entry, ledger_account, ledger_amount, created_on,
       if(regexp_full_match(
              load_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800)'),
          try_strptime(load_date, '%Y-%m-%d %H:%M:%S %z'), NULL) AS loaded_at,
       hostname, username, filename, load_label
FROM ledger_content c
LEFT JOIN ledger_versions v ON v.ledger_version = version_from
LEFT JOIN loads l ON l.ledger_version = version_from
WHERE version_to IS NULL
