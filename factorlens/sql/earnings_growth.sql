-- Yearly figures per company, the change on the year directly before, and the years of profit growth in a row.
WITH RECURSIVE y AS (
  SELECT ticker, fiscal_year,
         CASE WHEN isnan(turnover) THEN NULL ELSE turnover END AS turnover,
         CASE WHEN isnan(operating_profit) THEN NULL ELSE operating_profit END AS operating_profit
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, fiscal_year ORDER BY period_idx) AS rn
        FROM balance_history WHERE fiscal_year IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT y.*, CASE WHEN p.turnover > 0 THEN p.turnover END AS prior, y.operating_profit - p.operating_profit AS profit_change
  FROM y LEFT JOIN y p ON p.ticker = y.ticker AND p.fiscal_year = y.fiscal_year - 1
), run AS (
  SELECT ticker, fiscal_year, 1 AS n FROM c WHERE profit_change > 0
  UNION ALL
  SELECT c.ticker, c.fiscal_year, run.n + 1 FROM run JOIN c
    ON c.ticker = run.ticker AND c.fiscal_year = run.fiscal_year + 1 AND c.profit_change > 0
)
SELECT ticker, fiscal_year, turnover, operating_profit, operating_profit / nullif(turnover, 0) * 100 AS operating_margin,
       (turnover - prior) / prior * 100 AS turnover_growth, profit_change,
       CAST(coalesce((SELECT max(n) FROM run WHERE run.ticker = c.ticker AND run.fiscal_year = c.fiscal_year), 0) AS INTEGER) AS growth_years
FROM c
