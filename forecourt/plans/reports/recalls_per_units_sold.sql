SELECT make, year, coalesce(sum(units_sold), 0)::BIGINT AS units, count(DISTINCT recall_id) AS recalls,
       count(DISTINCT vehicle_id) AS vehicles_recalled,
       if(units > 0, 100000 * recalls / units, NULL) AS recalls_per_100k
FROM (
    SELECT make, year(full_date)::INT AS year, units_sold FROM {{named_sales}}
    UNION ALL BY NAME
    SELECT make, year, recall_id, vehicle_id FROM fact_recalls JOIN dim_vehicle USING (vehicle_id)
    WHERE recall_id IS NOT NULL AND year > 0
)
WHERE make IS NOT NULL
GROUP BY make, year
