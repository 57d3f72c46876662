SELECT load_id, row_pos, field_name,
       CASE field_name WHEN 'tx_line' THEN tx_line WHEN 'tx_date' THEN tx_date WHEN 'tx_amount' THEN tx_amount
                       WHEN 'tx_cleared' THEN tx_cleared WHEN 'tx_virtual' THEN tx_virtual ELSE tx_cost
       END AS raw_value
FROM (SELECT *, unnest(bad_fields) AS field_name FROM ({{checked_register_rows}}))
