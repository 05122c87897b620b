-- Distinct snapshot rows.
SELECT DISTINCT * FROM fund_snapshots
