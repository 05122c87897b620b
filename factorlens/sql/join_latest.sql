-- Latest snapshot joined one-to-one with the latest statement per ticker.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn FROM fund_snapshots) WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC NULLS LAST, period_idx ASC) AS rn FROM balance_history) WHERE rn = 1)
SELECT s.ticker, s.snapshot_ns, s.run_id, t.fiscal_year, t.period_idx,
  CASE WHEN isnan(s.market_cap) THEN NULL ELSE s.market_cap END AS market_cap,
  CASE WHEN isnan(s.roce) THEN NULL ELSE s.roce END AS roce,
  CASE WHEN isnan(t.total_liabilities) THEN NULL ELSE t.total_liabilities END AS total_liabilities,
  CASE WHEN isnan(t.cash) THEN NULL ELSE t.cash END AS cash,
  CASE WHEN isnan(t.operating_profit) THEN NULL ELSE t.operating_profit END AS operating_profit
FROM s JOIN t ON s.ticker = t.ticker
