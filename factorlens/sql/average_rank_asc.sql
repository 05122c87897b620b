-- Average rank of market cap over the distinct snapshot rows, smallest first.
WITH d AS (SELECT DISTINCT * FROM fund_snapshots),
v AS (SELECT ticker, snapshot_ns, run_id, market_cap,
             CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS x FROM d)
SELECT ticker, snapshot_ns, run_id, market_cap,
  CASE WHEN x IS NOT NULL THEN rank() OVER (ORDER BY x ASC NULLS LAST) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 END AS cap_rank
FROM v
