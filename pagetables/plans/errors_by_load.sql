-- Fetches by kind and by the number of requests in flight when they started, counted pair by pair.
WITH f AS (
    SELECT DISTINCT 'listing' AS kind, fetch_id, status, elapsed_ms, epoch_us(fetched_at) AS stop FROM listing_pages WHERE elapsed_ms >= 0
    UNION ALL
    SELECT DISTINCT 'detail', fetch_id, status, elapsed_ms, epoch_us(fetched_at) FROM detail_pages WHERE elapsed_ms >= 0
), spans AS (
    SELECT *, stop - 1000 * elapsed_ms::BIGINT AS start FROM f
), loads AS (
    SELECT a.kind, a.fetch_id, a.status, count(b.fetch_id) + (a.elapsed_ms = 0)::INT AS in_flight
    FROM spans a LEFT JOIN spans b ON b.start <= a.start AND b.stop > a.start
    GROUP BY a.kind, a.fetch_id, a.status, a.elapsed_ms
)
SELECT kind, in_flight, count(*) AS n_fetches,
       count(*) FILTER (WHERE status = 429) AS n_throttled,
       count(*) FILTER (WHERE status IS NULL OR status = 429 OR status >= 500) AS n_failed
FROM loads
GROUP BY ALL
