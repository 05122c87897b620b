-- Every company month by month as it was known then, with its later share-price growth.
WITH d AS (
  SELECT unnest(generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS as_of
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
  SELECT s.as_of, s.ticker, s.snapshot_ns, t.fiscal_year,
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
    CASE WHEN value_rank + quality_rank IS NOT NULL THEN
      rank() OVER (PARTITION BY as_of ORDER BY value_rank + quality_rank NULLS LAST)
      + (count(*) OVER (PARTITION BY as_of, value_rank + quality_rank) - 1) / 2.0 END AS composite_rank,
    (SELECT max(row(snapshot_ns, run_id, share_price)) FROM p WHERE p.ticker = r.ticker AND snapshot_ns < epoch_ns(as_of::TIMESTAMP))[3] AS share_price,
    (SELECT max(row(snapshot_ns, run_id, share_price)) FROM p WHERE p.ticker = r.ticker AND snapshot_ns < epoch_ns((as_of + INTERVAL 6 MONTH)::TIMESTAMP) AND snapshot_ns >= epoch_ns(as_of::TIMESTAMP))[3] AS price_6m,
    (SELECT max(row(snapshot_ns, run_id, share_price)) FROM p WHERE p.ticker = r.ticker
      AND snapshot_ns >= epoch_ns(as_of::TIMESTAMP) AND snapshot_ns < epoch_ns((as_of + INTERVAL 12 MONTH)::TIMESTAMP))[3] AS price_12m
  FROM r
)
SELECT as_of, ticker, snapshot_ns, fiscal_year, market_cap, roce, enterprise_value, earnings_yield,
       value_rank::DOUBLE AS value_rank, quality_rank::DOUBLE AS quality_rank, composite_rank::DOUBLE AS composite_rank, share_price,
       CASE WHEN as_of + INTERVAL 6 MONTH <= DATE '2025-01-01' THEN price_6m / share_price END AS growth_6m,
       CASE WHEN as_of + INTERVAL 12 MONTH <= DATE '2025-01-01' THEN price_12m / share_price END AS growth_12m
FROM g
