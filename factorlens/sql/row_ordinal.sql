-- Statement rows numbered per ticker from the newest.
SELECT ticker, period_idx, fiscal_year,
  CAST(row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC NULLS LAST, period_idx ASC) - 1 AS INTEGER) AS period_pos
FROM balance_history
