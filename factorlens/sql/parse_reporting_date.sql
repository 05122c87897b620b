-- Reporting dates parsed as two-digit day, month abbreviation and four-digit year.
SELECT ticker, period_idx, reporting_date,
  CASE WHEN regexp_full_match(reporting_date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
       THEN CAST(try_strptime(reporting_date, '%d %b %Y') AS DATE) END AS report_date
FROM balance_history
