WITH RECURSIVE walk AS (
    SELECT ledger_label, [ledger_label] AS seen, parent_label FROM org_units
    UNION ALL
    SELECT w.ledger_label, list_append(seen, u.ledger_label), u.parent_label
    FROM walk w JOIN org_units u ON u.ledger_label = w.parent_label
    WHERE NOT list_contains(seen, u.ledger_label)
)
SELECT ledger_label, seen[-1] AS ancestor_label, (len(seen) - 1)::INT AS distance,
       coalesce(parent_label NOT IN (SELECT ledger_label FROM org_units), true) AS is_top
FROM walk
