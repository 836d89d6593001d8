-- Distinct detail urls requested per run (null run: the watch crawl), counted exactly.
SELECT run_id, count(DISTINCT url) AS approx_urls
FROM detail_pages
GROUP BY run_id
