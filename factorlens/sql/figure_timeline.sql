-- Unbroken stretches of equal values of each reported figure, in order of time.
WITH snapshots AS (
  SELECT DISTINCT ticker, snapshot_ns, run_id, shares_in_issue, dividends_per_share, dividend_cover, nav_per_share, earnings_per_share,
    net_gearing, gross_gearing, debt_ratio, debt_to_equity, assets_to_equity, cash_to_equity, roce, eps_growth, dps_growth
  FROM fund_snapshots),
figures AS (
  SELECT * FROM (UNPIVOT snapshots ON COLUMNS(* EXCLUDE (ticker, snapshot_ns, run_id)) INTO NAME figure VALUE value) WHERE NOT isnan(value)),
marked AS (
  SELECT *, CASE WHEN value = lag(value) OVER (PARTITION BY ticker, figure ORDER BY snapshot_ns, run_id) THEN 0 ELSE 1 END AS fresh FROM figures),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY ticker, figure ORDER BY snapshot_ns, run_id) AS span_no FROM marked)
SELECT ticker, figure, CAST(span_no AS INTEGER) AS span_no, min(value) AS value, min(snapshot_ns) AS first_ns, max(snapshot_ns) AS last_ns,
  count(*) AS n_snapshots
FROM numbered GROUP BY ticker, figure, span_no
