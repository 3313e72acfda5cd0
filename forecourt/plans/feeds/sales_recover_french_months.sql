SELECT DISTINCT snapshot, recovered_date AS sale_date, vehicle_make, vehicle_model, units_sold
FROM {{sheet_cells}} AS cells
WHERE cells.sale_date IS NULL AND recovered_date IS NOT NULL
  AND vehicle_make IS NOT NULL AND vehicle_model IS NOT NULL AND units_sold IS NOT NULL
