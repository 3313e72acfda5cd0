SELECT *, violations = 0 AS passed
FROM (
    SELECT 'dim_date' AS table_name, 'primary_key' AS rule, count(*) AS rows_checked,
           count(*) - count(DISTINCT date_id) AS violations
    FROM dim_date
    UNION ALL SELECT 'dim_date', 'natural_key', count(*), count(*) - count(DISTINCT [full_date]) FROM dim_date
    UNION ALL SELECT 'dim_vehicle', 'primary_key', count(*), count(*) - count(DISTINCT vehicle_id)
    FROM dim_vehicle
    UNION ALL SELECT 'dim_vehicle', 'natural_key', count(*), count(*) - count(DISTINCT (make, model))
    FROM dim_vehicle
    UNION ALL SELECT 'dim_indicator', 'primary_key', count(*), count(*) - count(DISTINCT indicator_id)
    FROM dim_indicator
    UNION ALL SELECT 'dim_indicator', 'natural_key', count(*), count(*) - count(DISTINCT [series_id])
    FROM dim_indicator
    UNION ALL SELECT 'fact_sales', 'primary_key', count(*), count(*) - count(DISTINCT id) FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'natural_key', count(*), count(*) - count(DISTINCT (date_id, vehicle_id))
    FROM fact_sales
    UNION ALL SELECT 'fact_macro', 'primary_key', count(*), count(*) - count(DISTINCT id) FROM fact_macro
    UNION ALL SELECT 'fact_macro', 'natural_key', count(*), count(*) - count(DISTINCT (date_id, indicator_id))
    FROM fact_macro
    UNION ALL SELECT 'fact_recalls', 'primary_key', count(*), count(*) - count(DISTINCT id) FROM fact_recalls
    UNION ALL SELECT 'fact_recalls', 'natural_key', count(*), count(*) - count(DISTINCT (vehicle_id, recall_id))
    FROM fact_recalls
    UNION ALL SELECT 'fact_sales', 'date_id', count(*),
                     count(date_id) FILTER (date_id NOT IN (SELECT date_id FROM dim_date))
    FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'vehicle_id', count(*),
                     count(vehicle_id) FILTER (vehicle_id NOT IN (SELECT vehicle_id FROM dim_vehicle))
    FROM fact_sales
    UNION ALL SELECT 'fact_macro', 'date_id', count(*),
                     count(date_id) FILTER (date_id NOT IN (SELECT date_id FROM dim_date))
    FROM fact_macro
    UNION ALL SELECT 'fact_macro', 'indicator_id', count(*),
                     count(indicator_id) FILTER (indicator_id NOT IN (SELECT indicator_id FROM dim_indicator))
    FROM fact_macro
    UNION ALL SELECT 'fact_recalls', 'vehicle_id', count(*),
                     count(vehicle_id) FILTER (vehicle_id NOT IN (SELECT vehicle_id FROM dim_vehicle))
    FROM fact_recalls
)
