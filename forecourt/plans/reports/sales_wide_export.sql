SELECT make, model, year, COLUMNS('m\d\d')::BIGINT
FROM (
    SELECT make, model, year(full_date)::INT AS year, strftime(full_date, 'm%m') AS label, units_sold
    FROM {{named_sales}}
    WHERE make IS NOT NULL AND model IS NOT NULL
)
PIVOT (
    sum(units_sold)
    FOR label IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
)
