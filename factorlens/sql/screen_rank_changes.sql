-- Per ticker and screen run: final rank, the previous run's final rank and the change.
WITH r AS (SELECT DISTINCT ticker, run_id, snapshot_ns,
             CASE WHEN isnan(final_rank) THEN NULL ELSE final_rank END AS final_rank FROM screen_history),
t AS (SELECT run_id, max(snapshot_ns) AS run_ns FROM r GROUP BY run_id),
j AS (SELECT r.ticker, r.run_id, t.run_ns, r.final_rank FROM r JOIN t ON r.run_id = t.run_id)
SELECT ticker, run_id, run_ns, final_rank,
  lag(run_id) OVER (PARTITION BY ticker ORDER BY run_ns, run_id) AS prev_run_id,
  lag(final_rank) OVER (PARTITION BY ticker ORDER BY run_ns, run_id) AS prev_final_rank,
  final_rank - lag(final_rank) OVER (PARTITION BY ticker ORDER BY run_ns, run_id) AS rank_change
FROM j
