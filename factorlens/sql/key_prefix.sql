-- The five smallest statement tickers in code-point order.
SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) - 1 AS INTEGER) AS pos
FROM (SELECT DISTINCT ticker FROM balance_history) ORDER BY ticker LIMIT 5
