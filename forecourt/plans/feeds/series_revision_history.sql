WITH daily AS (
    SELECT series_id, observation_date, ingest_date, min(value) AS value FROM {{series_transform}} GROUP BY ALL
), changes AS (
    FROM daily
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_id, observation_date ORDER BY ingest_date)
)
SELECT series_id, observation_date, (row_number() OVER turns)::INT AS version, value,
       ingest_date AS valid_from, lead(ingest_date) OVER turns AS valid_to
FROM changes
WINDOW turns AS (PARTITION BY series_id, observation_date ORDER BY ingest_date)
