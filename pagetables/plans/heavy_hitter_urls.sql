-- Detail urls holding at least 0.75% of all distinct fetches, with their exact counts.
WITH f AS (SELECT DISTINCT fetch_id, url FROM detail_pages)
SELECT url, count(*) AS est_fetches
FROM f
GROUP BY url
HAVING count(*) >= 0.0075 * (SELECT count(*) FROM f)
