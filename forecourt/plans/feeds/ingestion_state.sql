WITH judged AS (
    SELECT *, list_max([try_cast(sent ->> 'date' AS DATE) FOR sent IN listed
                        IF (sent ->> 'date') SIMILAR TO '\d{4}-\d{2}-\d{2}' AND (sent ->> 'date') >= '0001'])
                  AS newest
    FROM {{judged_responses}}
)
SELECT series_id,
       count(fetch_id) AS attempts,
       count(*) FILTER (status = 'FAILED') AS failures,
       max(fetched_at) AS last_attempt_at,
       last(status ORDER BY fetched_at, fetch_id) AS last_status,
       max(fetched_at) FILTER (status = 'SUCCESS') AS last_ingestion_at,
       last(len(listed) ORDER BY fetched_at, fetch_id) FILTER (status = 'SUCCESS') AS record_count,
       max(newest) AS newest_date
FROM (SELECT series_id FROM judged UNION SELECT series_id FROM dim_indicator)
LEFT JOIN judged USING (series_id)
WHERE series_id IS NOT NULL
GROUP BY series_id
