-- Per table and UTC day of fetch: fetches, fetches stored over an hour late, largest delay.
WITH f AS (
    SELECT DISTINCT 'listing_pages' AS source, fetch_id, fetched_at, stored_at FROM listing_pages
    UNION ALL
    SELECT DISTINCT 'detail_pages' AS source, fetch_id, fetched_at, stored_at FROM detail_pages
)
SELECT source,
       DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS day,
       count(*) AS n_fetches,
       count(*) FILTER (WHERE epoch_us(stored_at) - epoch_us(fetched_at) > 3600000000) AS n_late,
       CAST(max((epoch_us(stored_at) - epoch_us(fetched_at)) // 1000000) AS BIGINT) AS max_delay_s
FROM f
GROUP BY ALL
