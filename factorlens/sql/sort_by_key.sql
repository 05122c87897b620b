-- Distinct tickers with their 0-based position in code-point order.
SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) - 1 AS INTEGER) AS pos
FROM (SELECT DISTINCT ticker FROM fund_snapshots)
