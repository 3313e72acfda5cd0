WITH ages AS (
    SELECT snapshot, row_number() OVER (ORDER BY snapshot DESC) AS age FROM {{sales_validate}}
), figures AS (
    SELECT age, sale_date, vehicle_make, vehicle_model, min(units_sold) AS units
    FROM {{sheet_figures}} JOIN ages USING (snapshot)
    GROUP BY ALL
)
SELECT sale_date, vehicle_make, vehicle_model, older.units AS old_units, newer.units AS new_units,
       CASE WHEN older.units IS NULL THEN 'ADDED'
            WHEN newer.units IS NULL THEN 'REMOVED' ELSE 'RESTATED' END AS change
FROM (FROM figures WHERE age = 2) AS older
FULL JOIN (FROM figures WHERE age = 1) AS newer USING (sale_date, vehicle_make, vehicle_model)
WHERE older.units IS DISTINCT FROM newer.units
