SELECT * REPLACE (round(units_sold)::INT AS units_sold)
FROM {{sales_transform}}
ANTI JOIN stg_sales USING (sale_date, vehicle_make, vehicle_model, year, month)
WHERE round(units_sold) BETWEEN -2147483648 AND 2147483647
