-- Without the ids.
SELECT full_date, year, month, month_name, false AS is_new FROM dim_date
UNION ALL
SELECT day, year(day)::INT, month(day)::INT, rpad(monthname(day), 9, ' '), true
FROM (
    SELECT sale_date AS day FROM stg_sales
    UNION SELECT observation_date FROM stg_series
    EXCEPT SELECT full_date FROM dim_date
)
