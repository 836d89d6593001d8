-- Per run and url with a failed attempt: attempts, failures, last status, success.
WITH f AS (
    SELECT DISTINCT 'listing' AS kind, fetch_id, run_id, url, fetched_at, status
    FROM listing_pages WHERE run_id IS NOT NULL
    UNION
    SELECT DISTINCT 'detail' AS kind, fetch_id, run_id, url, fetched_at, status
    FROM detail_pages WHERE run_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM f
)
SELECT run_id, url, kind,
       count(*) AS attempts,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
       max(CASE WHEN rn = 1 THEN status END) AS final_status,
       coalesce(bool_or(status = 200), false) AS succeeded
FROM ranked
GROUP BY run_id, url, kind
HAVING count(*) FILTER (WHERE status IS NULL OR status <> 200) > 0
