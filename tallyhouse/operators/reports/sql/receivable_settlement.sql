WITH postings AS (
    SELECT *, sum(abs(ledger_amount)) OVER (
        PARTITION BY source_id, ledger_payee, ledger_commodity, sign(ledger_amount)
        ORDER BY ledger_date, ledger_line, ledger_entry, version_from
    ) AS upto
    FROM ledger_content
    WHERE version_to IS NULL AND ledger_account = 'Assets:Receivable' AND ledger_virtual IS NOT TRUE
      AND ledger_date IS NOT NULL AND ledger_amount <> 0
), spans AS (
    SELECT *, upto - abs(ledger_amount) AS above FROM postings
), filled AS (
    SELECT i.source_id, i.version_from, i.ledger_line, i.ledger_entry, i.ledger_payee, i.ledger_date,
           i.ledger_amount, max(p.ledger_date) AS last_payment,
           sum(if(p.upto IS NULL, 0, least(i.upto, p.upto) - greatest(i.above, p.above)))::DECIMAL(14, 2) AS paid
    FROM spans i
    LEFT JOIN spans p ON p.ledger_amount < 0 AND p.source_id = i.source_id
                     AND p.ledger_payee IS NOT DISTINCT FROM i.ledger_payee
                     AND p.ledger_commodity IS NOT DISTINCT FROM i.ledger_commodity
                     AND p.above < i.upto AND p.upto > i.above
    WHERE i.ledger_amount > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (last_payment), (ledger_amount - paid)::DECIMAL(14, 2) AS outstanding,
       if(paid = ledger_amount, last_payment, NULL) AS settled_on
FROM filled
