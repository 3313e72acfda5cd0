SELECT DISTINCT ON (series_id, observation_date) series_id, observation_date, value, fetch_id, fetched_at
FROM {{response_observations}}
ANTI JOIN stg_series USING (series_id, observation_date)
ORDER BY fetched_at, fetch_id, value
