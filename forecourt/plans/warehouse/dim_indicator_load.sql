-- Without the ids.
SELECT series_id, false AS is_new FROM dim_indicator
UNION ALL
SELECT series_id, true FROM (SELECT series_id FROM stg_series EXCEPT SELECT series_id FROM dim_indicator)
