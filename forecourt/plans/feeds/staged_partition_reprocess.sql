WITH sheet AS {{sales_transform}}
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       count(*) AS row_count, sum(units_sold) AS units, replaced
FROM (
    SELECT sale_date, units_sold, true AS replaced FROM sheet
    UNION ALL
    SELECT sale_date, units_sold, false FROM stg_sales
    WHERE sale_date IS NOT NULL AND date_trunc('month', sale_date) NOT IN (SELECT sale_date FROM sheet)
)
GROUP BY ALL
