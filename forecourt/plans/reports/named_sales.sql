-- The sales facts that have a date and a figure, with their names where the dimension has them.
SELECT id, vehicle_id, full_date, date_trunc('month', full_date)::DATE AS month_start, make, model, units_sold
FROM fact_sales JOIN dim_date USING (date_id) LEFT JOIN dim_vehicle USING (vehicle_id)
WHERE full_date IS NOT NULL AND units_sold IS NOT NULL
