SELECT snapshot, label, sale_date,
       count(*) AS cells,
       count(*) FILTER (class = 1) AS bad_label,
       count(*) FILTER (class = 2) AS missing_name,
       count(*) FILTER (class = 3) AS empty_units,
       count(*) FILTER (class = 4) AS bad_units,
       count(figure) - count(DISTINCT figure) AS duplicates,
       count(DISTINCT figure) AS kept
FROM (
    SELECT *,
           CASE WHEN sale_date IS NULL THEN 1
                WHEN vehicle_make IS NULL OR vehicle_model IS NULL THEN 2
                WHEN cell = '' THEN 3
                WHEN units_sold IS NULL THEN 4 END AS class,
           if(class IS NULL, {make: vehicle_make, model: vehicle_model, units: units_sold}, NULL) AS figure
    FROM {{sheet_cells}}
)
GROUP BY snapshot, label, sale_date
