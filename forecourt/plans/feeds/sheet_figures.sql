-- The distinct valid figures of every snapshot.
SELECT DISTINCT snapshot, sale_date, vehicle_make, vehicle_model, units_sold
FROM {{sheet_cells}}
WHERE sale_date IS NOT NULL AND vehicle_make IS NOT NULL AND vehicle_model IS NOT NULL
  AND units_sold IS NOT NULL
