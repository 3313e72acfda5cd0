SELECT observation_date, series_id, value, year, month
FROM {{series_transform}}
ANTI JOIN stg_series USING (series_id, observation_date)
QUALIFY rank() OVER (PARTITION BY series_id, observation_date ORDER BY ingest_date) = 1
