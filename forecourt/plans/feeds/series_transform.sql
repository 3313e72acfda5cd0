SELECT series_id, fetched_at::DATE AS ingest_date, observation_date, value,
       year(observation_date)::INT AS year, month(observation_date)::INT AS month
FROM {{response_observations}}
WHERE fetch_id IN (SELECT fetch_id FROM {{series_ingest}} WHERE landed)
