-- How shortlists of several sizes and weightings of cheapness against quality would have done in the past.
WITH d AS (
  SELECT as_of, row_number() OVER (ORDER BY as_of) AS nth
  FROM (SELECT unnest([DATE '2023-04-01', DATE '2023-07-01', DATE '2023-10-01',
                       DATE '2024-01-01', DATE '2024-04-01', DATE '2024-07-01']) AS as_of)
), snap AS (
  SELECT * FROM (
    SELECT d.*, ticker, snapshot_ns, market_cap, roce,
           row_number() OVER (PARTITION BY as_of, ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn
    FROM fund_snapshots JOIN d ON snapshot_ns < epoch_ns(as_of::TIMESTAMP)) WHERE rn = 1
), stmt AS (
  SELECT * FROM (
    SELECT as_of, ticker, fiscal_year, total_liabilities, cash, operating_profit,
           row_number() OVER (PARTITION BY as_of, ticker ORDER BY fiscal_year DESC NULLS LAST, period_idx ASC) AS rn
    FROM balance_history JOIN d
      ON regexp_full_match(reporting_date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
     AND CAST(try_strptime(reporting_date, '%d %b %Y') AS DATE) < as_of) WHERE rn = 1
), j AS (
  SELECT s.as_of, s.nth, s.ticker, s.snapshot_ns, t.fiscal_year,
         CASE WHEN isnan(s.market_cap) THEN NULL ELSE s.market_cap END AS market_cap,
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
      + (count(*) OVER (PARTITION BY as_of, earnings_yield) - 1) / 2.0 END AS value_rank,
    CASE WHEN roce IS NOT NULL THEN
      rank() OVER (PARTITION BY as_of ORDER BY roce DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY as_of, roce) - 1) / 2.0 END AS quality_rank
  FROM y
), p AS (
  SELECT ticker, snapshot_ns, run_id, share_price FROM fund_snapshots WHERE share_price > 0 AND isfinite(share_price)
), g AS (
  SELECT *,
    (SELECT max(row(snapshot_ns, run_id, share_price)) FROM p WHERE p.ticker = r.ticker AND snapshot_ns < epoch_ns((as_of + INTERVAL 6 MONTH)::TIMESTAMP) AND snapshot_ns >= epoch_ns(as_of::TIMESTAMP))[3]
    / (SELECT max(row(snapshot_ns, run_id, share_price)) FROM p WHERE p.ticker = r.ticker AND snapshot_ns < epoch_ns(as_of::TIMESTAMP))[3] AS growth
  FROM r
), setting AS (
  SELECT n, w FROM (SELECT unnest([10, 20, 30, 50, 100]) AS n), (SELECT unnest([0, 0.25, 0.5, 0.75, 1]::DOUBLE[]) AS w)
), pick AS (
  SELECT * FROM (
    SELECT n, w, as_of, nth, ticker, growth,
           row_number() OVER (PARTITION BY n, w, as_of ORDER BY w * value_rank + (1 - w) * quality_rank NULLS LAST, ticker) AS place
    FROM g, setting) WHERE place <= n
), by_date AS (
  SELECT n, w, as_of, avg(growth) AS pick_growth,
         count(*) FILTER (WHERE nth > 1 AND NOT EXISTS (
           SELECT 1 FROM pick o WHERE o.n = pick.n AND o.w = pick.w AND o.ticker = pick.ticker AND o.nth = pick.nth - 1)) AS replaced
  FROM pick GROUP BY n, w, as_of
), everyone AS (
  SELECT as_of, avg(growth) AS growth FROM g GROUP BY as_of
)
SELECT n AS shortlist_size, w AS value_weight, count(pick_growth) AS n_dates, avg(pick_growth) AS mean_growth,
       min(pick_growth) AS worst_growth, avg(everyone.growth) FILTER (WHERE pick_growth IS NOT NULL) AS universe_growth,
       coalesce(sum(replaced), 0) / 5 AS mean_replaced
FROM setting LEFT JOIN by_date USING (n, w) LEFT JOIN everyone USING (as_of) GROUP BY n, w
