-- Earnings yield of each joined company: operating profit / enterprise value * 100.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn FROM fund_snapshots) WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC NULLS LAST, period_idx ASC) AS rn FROM balance_history) WHERE rn = 1),
j AS (SELECT s.ticker,
  CASE WHEN isnan(s.market_cap) THEN NULL ELSE s.market_cap END
  + CASE WHEN isnan(t.total_liabilities) THEN NULL ELSE t.total_liabilities END
  - CASE WHEN isnan(t.cash) THEN NULL ELSE t.cash END AS enterprise_value,
  CASE WHEN isnan(t.operating_profit) THEN NULL ELSE t.operating_profit END AS operating_profit
  FROM s JOIN t ON s.ticker = t.ticker)
SELECT ticker, operating_profit, enterprise_value, operating_profit / nullif(enterprise_value, 0) * 100 AS earnings_yield FROM j
