-- Each ticker's newest statement column.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC NULLS LAST, period_idx ASC) AS rn
  FROM balance_history) WHERE rn = 1
