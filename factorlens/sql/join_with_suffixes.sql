-- Latest snapshot and latest screen result per ticker, clashing names suffixed.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn FROM fund_snapshots) WHERE rn = 1),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn FROM screen_history) WHERE rn = 1)
SELECT s.ticker, s.name AS name_x, s.snapshot_ns AS snapshot_ns_x, s.sector AS sector_x,
  CASE WHEN isnan(s.market_cap) THEN NULL ELSE s.market_cap END AS market_cap_x,
  CASE WHEN isnan(s.roce) THEN NULL ELSE s.roce END AS roce_x, s.run_id AS run_id_x,
  h.name AS name_y, h.snapshot_ns AS snapshot_ns_y, h.sector AS sector_y,
  CASE WHEN isnan(h.market_cap) THEN NULL ELSE h.market_cap END AS market_cap_y,
  CASE WHEN isnan(h.roce) THEN NULL ELSE h.roce END AS roce_y, h.run_id AS run_id_y,
  CASE WHEN isnan(h.composite_rank) THEN NULL ELSE h.composite_rank END AS composite_rank, h.consensus,
  CASE WHEN isnan(h.final_rank) THEN NULL ELSE h.final_rank END AS final_rank
FROM s JOIN h ON s.ticker = h.ticker
