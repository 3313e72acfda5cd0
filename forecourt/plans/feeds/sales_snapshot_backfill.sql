WITH figures AS {{sheet_figures}}
SELECT DISTINCT ON (sale_date, vehicle_make, vehicle_model)
       sale_date, vehicle_make, vehicle_model, units_sold, snapshot
FROM figures
WHERE snapshot IN (SELECT snapshot FROM {{sales_validate}} WHERE verdict = 'PASSED')
  AND snapshot NOT IN (SELECT snapshot FROM figures WHERE units_sold < 0)
ORDER BY snapshot, units_sold
