-- Without the ids.
SELECT full_date, make, model, latest.units_sold,
       if(id IS NULL, 'INSERT', 'UPDATE') AS action, held.units_sold AS old_units
FROM (
    SELECT sale_date, vehicle_make, vehicle_model, min(round(units_sold))::INT
    FROM {{sales_transform}}
    WHERE round(units_sold) BETWEEN -2147483648 AND 2147483647
      AND (SELECT verdict FROM {{sales_validate}} WHERE is_latest) = 'PASSED'
      AND (SELECT min(units_sold) FROM {{sales_transform}}) >= 0
    GROUP BY ALL
) AS latest(full_date, make, model, units_sold)
LEFT JOIN (FROM fact_sales JOIN dim_date USING (date_id) JOIN dim_vehicle USING (vehicle_id)) AS held
    USING (full_date, make, model)
WHERE held.units_sold IS DISTINCT FROM latest.units_sold
