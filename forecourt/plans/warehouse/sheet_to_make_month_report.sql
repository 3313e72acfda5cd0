SELECT vehicle_make AS make, sale_date AS full_date, rpad(monthname(sale_date), 9, ' ') AS month_name,
       count(*) AS models, sum(units)::BIGINT AS units
FROM (
    SELECT sale_date, vehicle_make, vehicle_model, min(round(units_sold)) AS units
    FROM {{sales_transform}}
    WHERE round(units_sold) BETWEEN -2147483648 AND 2147483647
    GROUP BY ALL
)
GROUP BY ALL
