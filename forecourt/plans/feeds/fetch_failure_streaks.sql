SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, series_id,
       min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at, count(*) AS attempts,
       last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at, count(*) >= 3 AS retries_spent
FROM (
    SELECT *, count(*) FILTER (status <> 'FAILED') OVER turns AS run, lead(fetched_at) OVER turns AS next_at
    FROM {{judged_responses}}
    WINDOW turns AS (PARTITION BY series_id ORDER BY fetched_at, fetch_id)
)
WHERE status = 'FAILED'
GROUP BY series_id, run
