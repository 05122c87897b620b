-- Average rank of operating profit over all statement rows, largest first.
WITH v AS (SELECT ticker, period_idx, operating_profit,
                  CASE WHEN isnan(operating_profit) THEN NULL ELSE operating_profit END AS x FROM balance_history)
SELECT ticker, period_idx, operating_profit,
  CASE WHEN x IS NOT NULL THEN rank() OVER (ORDER BY x DESC NULLS LAST) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 END AS profit_rank
FROM v
