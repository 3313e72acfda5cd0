-- Without loaded_at, which is the time of the run.
SELECT 'stg_sales' AS table_name, NULL::VARCHAR AS series_id, year, month, count(*) AS rows_loaded
FROM {{sales_staging_load}}
GROUP BY year, month
UNION ALL
SELECT 'stg_series', series_id, year, month, count(*)
FROM {{series_staging_load}}
GROUP BY series_id, year, month
