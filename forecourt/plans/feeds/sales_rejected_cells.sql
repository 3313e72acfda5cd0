SELECT file_path, row_no, label, vehicle_make, vehicle_model, cell,
       if(vehicle_make IS NULL OR vehicle_model IS NULL, 'missing_name', 'bad_units') AS fault
FROM {{sheet_cells}}
WHERE snapshot = (SELECT max(snapshot) FROM {{sheet_rows}}) AND sale_date IS NOT NULL AND cell <> ''
  AND (vehicle_make IS NULL OR vehicle_model IS NULL OR units_sold IS NULL)
