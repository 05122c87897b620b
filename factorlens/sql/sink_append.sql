-- History after re-appending its newest run: other runs unchanged, the newest run once.
WITH last AS (SELECT max(run_id) AS run_id FROM screen_history)
SELECT * FROM screen_history WHERE run_id <> (SELECT run_id FROM last)
UNION ALL
SELECT DISTINCT * FROM screen_history WHERE run_id = (SELECT run_id FROM last)
