SELECT id, vehicle_id, full_date, units_sold, median_units,
       median(abs(units_sold - median_units)) OVER (PARTITION BY vehicle_id) AS spread
FROM (SELECT *, median(units_sold) OVER (PARTITION BY vehicle_id) AS median_units FROM {{named_sales}})
QUALIFY count(*) OVER (PARTITION BY vehicle_id) >= 12 AND spread > 0
    AND abs(units_sold - median_units) > 6 * spread
