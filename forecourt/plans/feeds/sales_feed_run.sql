-- Without the new ids.
WITH staged_by_run AS {{sales_staged_by_run}}
SELECT * FROM (WITH stg_sales AS (FROM staged_by_run) FROM {{sales_warehouse_load}})
