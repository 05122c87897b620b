-- The screen over data known before 2024-06-30 00:00 UTC.
WITH snap AS (
  SELECT * FROM (
    SELECT ticker, name, snapshot_ns, run_id, market_cap, roce,
           row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn
    FROM fund_snapshots WHERE snapshot_ns < 1719705600000000000) WHERE rn = 1
), stmt AS (
  SELECT * FROM (
    SELECT ticker, fiscal_year, period_idx, total_liabilities, cash, operating_profit,
           row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC NULLS LAST, period_idx ASC) AS rn
    FROM balance_history
    WHERE regexp_full_match(reporting_date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
      AND CAST(try_strptime(reporting_date, '%d %b %Y') AS DATE) < DATE '2024-06-30') WHERE rn = 1
), j AS (
  SELECT s.ticker, s.name, s.snapshot_ns, t.fiscal_year,
         CASE WHEN isnan(s.market_cap) THEN NULL ELSE s.market_cap END AS market_cap,
         CASE WHEN isnan(t.total_liabilities) THEN NULL ELSE t.total_liabilities END AS total_liabilities,
         CASE WHEN isnan(t.cash) THEN NULL ELSE t.cash END AS cash,
         CASE WHEN isnan(t.operating_profit) THEN NULL ELSE t.operating_profit END AS operating_profit,
         CASE WHEN isnan(s.roce) THEN NULL ELSE s.roce END AS roce
  FROM snap s JOIN stmt t ON s.ticker = t.ticker
), m AS (
  SELECT *, market_cap + total_liabilities - cash AS enterprise_value FROM j
), y AS (
  SELECT *, operating_profit / nullif(enterprise_value, 0) * 100 AS earnings_yield FROM m
), r1 AS (
  SELECT *,
    CASE WHEN earnings_yield IS NOT NULL THEN
      rank() OVER (ORDER BY earnings_yield DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY earnings_yield) - 1) / 2.0 END AS value_rank,
    CASE WHEN roce IS NOT NULL THEN
      rank() OVER (ORDER BY roce DESC NULLS LAST)
      + (count(*) OVER (PARTITION BY roce) - 1) / 2.0 END AS quality_rank
  FROM y
), r2 AS (
  SELECT *, value_rank + quality_rank AS composite_score FROM r1
), r3 AS (
  SELECT *,
    CASE WHEN composite_score IS NOT NULL THEN
      rank() OVER (ORDER BY composite_score ASC NULLS LAST)
      + (count(*) OVER (PARTITION BY composite_score) - 1) / 2.0 END AS composite_rank
  FROM r2
)
SELECT ticker, name, snapshot_ns, fiscal_year, market_cap, total_liabilities, cash, operating_profit,
       roce, enterprise_value, earnings_yield, value_rank, quality_rank, composite_score, composite_rank,
       CAST(row_number() OVER (ORDER BY composite_rank ASC NULLS LAST, ticker) AS INTEGER) AS shortlist_pos
FROM r3
ORDER BY composite_rank ASC NULLS LAST, ticker
LIMIT 30
