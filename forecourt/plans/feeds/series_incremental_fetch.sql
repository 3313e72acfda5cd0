WITH answers AS (
    SELECT DISTINCT ON (series_id) series_id, fetch_id, status,
           (SELECT max(observation_date) FROM stg_series WHERE series_id = judged.series_id) AS since
    FROM {{judged_responses}} AS judged
    ORDER BY fetched_at DESC, fetch_id DESC
)
SELECT answers.series_id, since,
       CASE WHEN status = 'FAILED' THEN 'FAILED' WHEN value IS NULL THEN 'NO_NEW_DATA' ELSE 'SUCCESS' END
           AS status,
       observation_date, value
FROM answers
LEFT JOIN {{response_observations}} AS kept
       ON kept.fetch_id = answers.fetch_id AND (since IS NULL OR observation_date >= since)
