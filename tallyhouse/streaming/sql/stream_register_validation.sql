SELECT load_id, count(*) AS row_count, count(*) FILTER (is_bad) AS bad_rows,
       min(row_pos) FILTER (is_bad) AS first_bad_pos,
       (sum(ledger_amount) FILTER (NOT is_bad AND ledger_amount > 0))::DECIMAL(24, 2) AS debits,
       (sum(ledger_amount) FILTER (NOT is_bad AND ledger_amount < 0))::DECIMAL(24, 2) AS credits,
       NOT bool_or(is_bad) AS loadable
FROM (SELECT *, len(bad_fields) > 0 AS is_bad FROM ({{checked_register_rows}}))
GROUP BY load_id
