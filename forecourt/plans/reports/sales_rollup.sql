SELECT year, quarter, make, sum(units_sold)::BIGINT AS units, count(DISTINCT vehicle_id) AS vehicles,
       count(*) AS facts
FROM (SELECT *, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter FROM {{named_sales}})
WHERE make IS NOT NULL
GROUP BY GROUPING SETS ((year, quarter, make), (year, quarter), (year, make), (year), (make), ())
HAVING count(*) > 0
