-- Without the new ids.
SELECT full_date, make, model, min(units_sold) AS units_sold
FROM stg_sales AS staged(full_date, make, model)
ANTI JOIN (FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_vehicle USING (vehicle_id))
    USING (full_date, make, model)
WHERE full_date IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
GROUP BY ALL
