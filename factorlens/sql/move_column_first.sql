-- Snapshot history with run_id first.
SELECT run_id, * EXCLUDE (run_id) FROM fund_snapshots
