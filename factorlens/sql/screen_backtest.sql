-- Six-month price growth of each quarter's shortlist beside that of all companies then screened.
WITH d AS (
  SELECT as_of, epoch_ns(as_of::TIMESTAMP) AS t0, epoch_ns((as_of + INTERVAL 6 MONTH)::TIMESTAMP) AS t1
  FROM (SELECT unnest([DATE '2023-04-01', DATE '2023-07-01', DATE '2023-10-01',
                       DATE '2024-01-01', DATE '2024-04-01', DATE '2024-07-01']) AS as_of)
), snap AS (
  SELECT * FROM (
    SELECT d.*, ticker, market_cap, roce,
           row_number() OVER (PARTITION BY as_of, ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn
    FROM fund_snapshots JOIN d ON snapshot_ns < t0) WHERE rn = 1
), stmt AS (
  SELECT * FROM (
    SELECT as_of, ticker, total_liabilities, cash, operating_profit,
           row_number() OVER (PARTITION BY as_of, ticker ORDER BY fiscal_year DESC NULLS LAST, period_idx ASC) AS rn
    FROM balance_history JOIN d
      ON regexp_full_match(reporting_date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
     AND CAST(try_strptime(reporting_date, '%d %b %Y') AS DATE) < as_of) WHERE rn = 1
), j AS (
  SELECT s.as_of, s.t0, s.t1, s.ticker,
         CASE WHEN isnan(s.roce) THEN NULL ELSE s.roce END AS roce,
         CASE WHEN isnan(t.operating_profit) THEN NULL ELSE t.operating_profit END AS operating_profit,
         CASE WHEN isnan(s.market_cap) THEN NULL ELSE s.market_cap END
           + CASE WHEN isnan(t.total_liabilities) THEN NULL ELSE t.total_liabilities END
           - CASE WHEN isnan(t.cash) THEN NULL ELSE t.cash END AS enterprise_value
  FROM snap s JOIN stmt t ON s.ticker = t.ticker AND s.as_of = t.as_of
), y AS (
  SELECT *, operating_profit / nullif(enterprise_value, 0) * 100 AS earnings_yield FROM j
), r AS (
  SELECT *,
    CASE WHEN earnings_yield IS NOT NULL THEN
      rank() OVER (PARTITION BY as_of ORDER BY earnings_yield DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY as_of, earnings_yield) - 1) / 2.0 END
    + CASE WHEN roce IS NOT NULL THEN
      rank() OVER (PARTITION BY as_of ORDER BY roce DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY as_of, roce) - 1) / 2.0 END AS score
  FROM y
), p AS (
  SELECT ticker, snapshot_ns, run_id, share_price FROM fund_snapshots WHERE share_price > 0 AND isfinite(share_price)
), g AS (
  SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY score ASC NULLS LAST, ticker) <= 30 AS picked,
    (SELECT max(row(snapshot_ns, run_id, share_price)) FROM p WHERE p.ticker = r.ticker AND snapshot_ns >= t0 AND snapshot_ns < t1)[3]
    / (SELECT max(row(snapshot_ns, run_id, share_price)) FROM p WHERE p.ticker = r.ticker AND snapshot_ns < t0)[3] AS growth
  FROM r
)
SELECT d.as_of, count(*) FILTER (WHERE picked) AS n_picks, count(growth) FILTER (WHERE picked) AS n_priced,
       avg(growth) FILTER (WHERE picked) AS pick_growth, count(growth) AS n_universe, avg(growth) AS universe_growth
FROM d LEFT JOIN g ON g.as_of = d.as_of GROUP BY d.as_of
