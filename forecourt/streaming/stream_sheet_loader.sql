SELECT DISTINCT ON (sale_date, vehicle_make, vehicle_model)
       sale_date, vehicle_make, vehicle_model, units_sold, snapshot
FROM {{sheet_figures}}
ORDER BY snapshot DESC, units_sold
