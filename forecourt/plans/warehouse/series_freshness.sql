SELECT *, (greatest(delivered_to, staged_to, loaded_to) - loaded_to)::INT AS days_behind
FROM (SELECT series_id, max(observation_date) AS delivered_to FROM {{response_observations}} GROUP BY ALL)
FULL JOIN (
    SELECT series_id, max(observation_date) AS staged_to FROM stg_series
    WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND isfinite(value)
    GROUP BY ALL
) USING (series_id)
FULL JOIN (SELECT series_id, max(full_date) AS loaded_to FROM {{named_observations}} GROUP BY ALL)
    USING (series_id)
