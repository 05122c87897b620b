-- Each snapshot ticker's company page URL and its newest successful fetch, if any.
WITH k AS (SELECT DISTINCT ticker, 'https://quotes.example.net/fundamentals/?epic=' || ticker AS url FROM fund_snapshots),
ok AS (SELECT url, fetch_id, fetched_at,
  row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetched_pages WHERE http_status = 200 AND fetch_error IS NULL)
SELECT k.ticker, k.url, ok.fetch_id, ok.fetched_at FROM k LEFT JOIN ok ON k.url = ok.url AND ok.rn = 1
