SELECT *, count(*) AS facts
FROM (
    SELECT 'fact_sales' AS table_name, 'dim_date' AS dimension, date_id AS missing_id
    FROM fact_sales ANTI JOIN dim_date USING (date_id)
    UNION ALL SELECT 'fact_sales', 'dim_vehicle', vehicle_id
    FROM fact_sales ANTI JOIN dim_vehicle USING (vehicle_id)
    UNION ALL SELECT 'fact_macro', 'dim_date', date_id
    FROM fact_macro ANTI JOIN dim_date USING (date_id)
    UNION ALL SELECT 'fact_macro', 'dim_indicator', indicator_id
    FROM fact_macro ANTI JOIN dim_indicator USING (indicator_id)
    UNION ALL SELECT 'fact_recalls', 'dim_vehicle', vehicle_id
    FROM fact_recalls ANTI JOIN dim_vehicle USING (vehicle_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
