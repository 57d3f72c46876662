WITH year_ends AS (
    SELECT make_date(y, 12, 31) AS valued_on FROM range(2019, 2025) t(y)
), held AS (
    SELECT source_id, ledger_commodity, valued_on, sum(ledger_amount)::DECIMAL(24, 2) AS quantity
    FROM ledger_content JOIN year_ends ON ledger_date <= valued_on
    WHERE version_to IS NULL AND ledger_virtual IS NOT TRUE AND ledger_commodity <> '$'
      AND starts_with(ledger_account, 'Assets:')
    GROUP BY ALL
)
SELECT h.*, price_date, price, quantity::DOUBLE * price AS market_value
FROM held h
ASOF LEFT JOIN ({{implied_prices}}) p ON p.ledger_commodity = h.ledger_commodity AND price_date <= valued_on
WHERE quantity <> 0
