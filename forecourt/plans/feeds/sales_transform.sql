SELECT sale_date, vehicle_make, vehicle_model, units_sold,
       year(sale_date)::INT AS year, month(sale_date)::INT AS month
FROM {{sheet_figures}}
WHERE snapshot = (SELECT max(snapshot) FROM {{sheet_rows}})
