WITH series AS {{series_transform}},
     starts AS (SELECT series_id, date_trunc('month', min(observation_date))::DATE AS start_date FROM series GROUP BY 1),
     offered(table_name, series_id, year, month, key) AS (
         SELECT 'stg_sales', NULL::VARCHAR, year, month, [sale_date::VARCHAR, vehicle_make, vehicle_model]
         FROM {{sales_transform}}
         UNION SELECT 'stg_series', series_id, NULL, NULL, [observation_date::VARCHAR] FROM series
         UNION SELECT 'stg_recalls', NULL, year, NULL, [vehicle_make, vehicle_model, recall_id] FROM {{records_transform}}
     ),
     staged(table_name, series_id, year, month, key) AS (
         SELECT 'stg_sales', NULL::VARCHAR, year, month, [sale_date::VARCHAR, vehicle_make, vehicle_model] FROM stg_sales
         UNION SELECT 'stg_series', series_id, NULL, NULL, [observation_date::VARCHAR]
               FROM stg_series JOIN starts USING (series_id) WHERE observation_date >= start_date
         UNION SELECT 'stg_recalls', NULL, year, NULL, [vehicle_make, vehicle_model, recall_id] FROM stg_recalls
     )
SELECT table_name, series_id, start_date, year, month,
       count(*) FILTER (kind = 'offered') AS batch_keys,
       count(*) FILTER (kind = 'staged') AS staged_keys,
       count(*) FILTER (kind = 'new') AS new_keys
FROM (
    SELECT 'offered' AS kind, * FROM offered
    UNION ALL SELECT 'staged', * FROM staged
    UNION ALL SELECT 'new', * FROM (FROM offered EXCEPT FROM staged)
)
LEFT JOIN starts USING (series_id)
GROUP BY table_name, series_id, start_date, year, month
HAVING batch_keys > 0
