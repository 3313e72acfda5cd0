-- Without the new ids.
WITH staged_by_run AS {{series_staged_by_run}}
SELECT * FROM (WITH stg_series AS (FROM staged_by_run) FROM {{macro_warehouse_load}})
