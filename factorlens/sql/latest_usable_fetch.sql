-- Newest successful fetch per URL and the URL's number of distinct fetches.
WITH ok AS (SELECT url, fetch_id, fetched_at,
  row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetched_pages WHERE http_status = 200 AND fetch_error IS NULL),
n AS (SELECT url, count(DISTINCT fetch_id) AS n_fetches FROM fetched_pages GROUP BY url)
SELECT ok.url, ok.fetch_id, ok.fetched_at, n.n_fetches FROM ok JOIN n ON ok.url = n.url WHERE rn = 1
