-- Stored fetches and rows per crawl kind, run and HTTP status.
SELECT kind, run_id, status,
       count(DISTINCT fetch_id) AS n_fetches,
       count(*) AS n_rows
FROM (
    SELECT 'listing' AS kind, fetch_id, run_id, status FROM listing_pages
    UNION ALL
    SELECT CASE WHEN run_id IS NULL THEN 'watch' ELSE 'detail' END AS kind, fetch_id, run_id, status
    FROM detail_pages
) AS f
GROUP BY kind, run_id, status
