WITH staged AS (
    SELECT sale_date, vehicle_make AS make, vehicle_model AS model, list([units_sold]) AS staged_units,
           count(DISTINCT units_sold) AS figures
    FROM stg_sales
    GROUP BY ALL
), loaded AS (
    SELECT full_date AS sale_date, make, model, [units_sold] AS loaded_units
    FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_vehicle USING (vehicle_id)
)
SELECT sale_date, count(staged_units) AS staged_keys, count(loaded_units) AS loaded_keys,
       count(*) FILTER (loaded_units IS NULL) AS only_staged,
       count(*) FILTER (staged_units IS NULL) AS only_loaded,
       count(*) FILTER (figures >= 2) AS conflicting_keys,
       count(*) FILTER (NOT list_contains(staged_units, loaded_units)) AS mismatched_keys
FROM staged FULL JOIN loaded USING (sale_date, make, model)
WHERE sale_date IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
GROUP BY sale_date
