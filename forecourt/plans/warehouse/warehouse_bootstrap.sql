WITH sizes AS (
    SELECT 'stg_sales' AS table_name, count(*) AS row_count FROM stg_sales
    UNION ALL SELECT 'stg_series', count(*) FROM stg_series
    UNION ALL SELECT 'stg_recalls', count(*) FROM stg_recalls
    UNION ALL SELECT 'dim_date', count(*)
    FROM (SELECT sale_date FROM stg_sales UNION SELECT observation_date FROM stg_series)
    UNION ALL SELECT 'dim_vehicle', count(*)
    FROM (SELECT vehicle_make, vehicle_model FROM stg_sales UNION SELECT vehicle_make, vehicle_model FROM stg_recalls)
    UNION ALL SELECT 'dim_indicator', count(*) FROM (SELECT DISTINCT series_id FROM stg_series)
    UNION ALL SELECT 'fact_sales', count(DISTINCT (sale_date, vehicle_make, vehicle_model))
    FROM stg_sales WHERE sale_date IS NOT NULL AND vehicle_make IS NOT NULL AND vehicle_model IS NOT NULL
    UNION ALL SELECT 'fact_macro', count(DISTINCT (observation_date, series_id))
    FROM stg_series WHERE observation_date IS NOT NULL AND series_id IS NOT NULL
    UNION ALL SELECT 'fact_recalls', count(DISTINCT (vehicle_make, vehicle_model, recall_id))
    FROM stg_recalls WHERE vehicle_make IS NOT NULL AND vehicle_model IS NOT NULL
)
SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names, row_count
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY ALL
