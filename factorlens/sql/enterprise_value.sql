-- Enterprise value of each joined company: index market cap + total liabilities - cash.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn FROM fund_snapshots) WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC NULLS LAST, period_idx ASC) AS rn FROM balance_history) WHERE rn = 1),
j AS (SELECT s.ticker,
  CASE WHEN isnan(s.market_cap) THEN NULL ELSE s.market_cap END AS market_cap,
  CASE WHEN isnan(t.total_liabilities) THEN NULL ELSE t.total_liabilities END AS total_liabilities,
  CASE WHEN isnan(t.cash) THEN NULL ELSE t.cash END AS cash
  FROM s JOIN t ON s.ticker = t.ticker)
SELECT ticker, market_cap, total_liabilities, cash, market_cap + total_liabilities - cash AS enterprise_value FROM j
