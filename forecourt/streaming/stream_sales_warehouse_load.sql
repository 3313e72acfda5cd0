-- The keys alone: ids and the winning figure depend on how the stream is cut into batches.
SELECT DISTINCT sale_date AS full_date, vehicle_make AS make, vehicle_model AS model
FROM stg_sales
WHERE sale_date IS NOT NULL AND vehicle_make IS NOT NULL AND vehicle_model IS NOT NULL
