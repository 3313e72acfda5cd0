-- The rows that each warehouse table has, and those that it gains from a load of all staging tables.
SELECT 'dim_date' AS table_name, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added
FROM {{dim_date_load}}
UNION ALL
SELECT 'dim_vehicle', count(*) FILTER (origin = 'stored'), count(*) FILTER (origin <> 'stored')
FROM {{dim_vehicle_load}}
UNION ALL
SELECT 'dim_indicator', (SELECT count(*) FROM dim_indicator), count(*)
FROM (SELECT series_id FROM stg_series EXCEPT SELECT series_id FROM dim_indicator)
UNION ALL
SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), count(*) FROM {{sales_warehouse_load}}
UNION ALL
SELECT 'fact_macro', (SELECT count(*) FROM fact_macro), count(*) FROM {{macro_warehouse_load}}
UNION ALL
SELECT 'fact_recalls', (SELECT count(*) FROM fact_recalls), count(*) FROM {{recalls_warehouse_load}}
