-- The valid observations of every response.
SELECT fetch_id, series_id, fetched_at,
       try_cast(sent ->> 'date' AS DATE) AS observation_date,
       try_cast(sent ->> 'value' AS DOUBLE) AS value
FROM (SELECT *, unnest(listed) AS sent FROM {{judged_responses}})
WHERE (sent ->> 'date') SIMILAR TO '\d{4}-\d{2}-\d{2}' AND year(observation_date) > 0
  AND (sent ->> 'value') SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AND isfinite(value)
