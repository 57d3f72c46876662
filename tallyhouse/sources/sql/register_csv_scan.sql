WITH pieces AS (
    SELECT load_id, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM export_files
), records AS (
    SELECT load_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS record_no, len(parts) AS n FROM pieces
), fields AS (
    SELECT load_id, record_no,
           NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){11}') AS malformed,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN regexp_extract_all(if(malformed, NULL, line || ','), '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM records
    WHERE record_no < n OR line <> ''
)
SELECT load_id, record_no, f[1] AS tx_line, f[2] AS tx_date, f[3] AS tx_payee, f[4] AS tx_account,
       f[5] AS tx_commodity, f[6] AS tx_amount, f[7] AS tx_cleared, f[8] AS tx_virtual, f[9] AS tx_note,
       f[10] AS tx_cost, f[11] AS tx_code, malformed
FROM fields
