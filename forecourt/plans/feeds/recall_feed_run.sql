-- Without the new ids.
WITH staged_by_run AS {{recalls_staged_by_run}}
SELECT * FROM (WITH stg_recalls AS (FROM staged_by_run) FROM {{recalls_warehouse_load}})
