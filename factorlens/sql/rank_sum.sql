-- Return on capital and dividend yield ranks of each latest snapshot, and the rank of their sum.
WITH l AS (SELECT * FROM (
  SELECT ticker, roce, dividend_yield, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_ns DESC, run_id DESC) AS rn
  FROM fund_snapshots) WHERE rn = 1),
v AS (SELECT ticker, CASE WHEN isnan(roce) THEN NULL ELSE roce END AS roce,
             CASE WHEN isnan(dividend_yield) THEN NULL ELSE dividend_yield END AS dividend_yield FROM l),
r AS (SELECT *,
  CASE WHEN roce IS NOT NULL THEN rank() OVER (ORDER BY roce DESC NULLS LAST) + (count(*) OVER (PARTITION BY roce) - 1) / 2.0 END AS roce_rank,
  CASE WHEN dividend_yield IS NOT NULL THEN rank() OVER (ORDER BY dividend_yield DESC NULLS LAST) + (count(*) OVER (PARTITION BY dividend_yield) - 1) / 2.0 END AS yield_rank
  FROM v),
s AS (SELECT *, roce_rank + yield_rank AS score FROM r)
SELECT ticker, roce, dividend_yield, roce_rank, yield_rank, score,
  CASE WHEN score IS NOT NULL THEN rank() OVER (ORDER BY score ASC NULLS LAST) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 END AS score_rank
FROM s
