-- Share price of every company in a published screen at the time and now.
WITH s AS (SELECT DISTINCT ON (run_id, ticker) run_id, ticker, snapshot_ns, final_rank FROM screen_history),
p AS (
  SELECT ticker, snapshot_ns, run_id, share_price FROM fund_snapshots
  WHERE share_price > 0 AND isfinite(share_price)
), j AS (
  SELECT s.*,
    (SELECT max(row(p.snapshot_ns, p.run_id, p.share_price)) FROM p WHERE p.ticker = s.ticker AND p.snapshot_ns <= s.snapshot_ns) AS e,
    (SELECT max(row(p.snapshot_ns, p.run_id, p.share_price)) FROM p WHERE p.ticker = s.ticker AND p.snapshot_ns > s.snapshot_ns) AS l
  FROM s
)
SELECT run_id, ticker, snapshot_ns, final_rank, e[3] AS entry_price, l[3] AS latest_price, l[3] / e[3] AS growth,
       (l[1] - snapshot_ns) // 86400000000000 AS days_held
FROM j
