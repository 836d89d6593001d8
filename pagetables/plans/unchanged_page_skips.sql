-- Per detail url: good fetches, and those whose body equals the previous good body.
WITH f AS (
    SELECT DISTINCT fetch_id, url, fetched_at, html FROM detail_pages WHERE status = 200
),
o AS (
    SELECT url, html,
           lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS prev_html
    FROM f
)
SELECT url, count(*) AS n_ok, count(*) FILTER (WHERE html = prev_html) AS n_unchanged
FROM o
GROUP BY url
