-- Each ticker's newest snapshot row, as stored.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn
  FROM fund_snapshots) WHERE rn = 1
