SELECT year, make, (row_number() OVER (PARTITION BY year, make ORDER BY units DESC, model))::INT AS place,
       model, units, units / nullif(sum(units) OVER (PARTITION BY year, make), 0) AS share_of_make
FROM (
    SELECT year(full_date)::INT AS year, make, model, sum(units_sold)::BIGINT AS units
    FROM {{named_sales}} WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
