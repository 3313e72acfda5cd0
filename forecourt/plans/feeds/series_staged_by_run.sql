-- The staged observations that a run of the feed hands to the warehouse: none if it fails a gate.
SELECT * FROM (FROM stg_series UNION ALL FROM {{series_staging_load}})
WHERE (
        SELECT bool_and(list_has_all(flatten([json_keys(sent) FOR sent IN listed]), ['date', 'value']))
        FROM {{judged_responses}}
        WHERE fetch_id IN (SELECT fetch_id FROM {{series_ingest}} WHERE landed)
    )
  AND EXISTS (FROM {{series_transform}} WHERE value <> 0)
