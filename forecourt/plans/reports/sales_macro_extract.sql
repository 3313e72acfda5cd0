WITH in_force AS (
    SELECT date_id, dim_date.full_date,
           arg_max(value, known.full_date) FILTER (series_id = 'JOBLESS') AS unemployment_rate,
           arg_max(value, known.full_date) FILTER (series_id = 'PRICES') AS cpi,
           arg_max(value, known.full_date) FILTER (series_id = 'BASERATE') AS interest_rate,
           arg_max(value, known.full_date) FILTER (series_id = 'OUTPUT') AS gdp,
           arg_max(value, known.full_date) FILTER (series_id = 'SENTIMENT') AS consumer_sentiment
    FROM dim_date
    LEFT JOIN (
        FROM {{named_observations}} WHERE series_id IN ('JOBLESS', 'PRICES', 'BASERATE', 'OUTPUT', 'SENTIMENT')
    ) AS known ON known.full_date <= dim_date.full_date
    GROUP BY ALL
)
SELECT id, full_date, make, model, units_sold, unemployment_rate, cpi, interest_rate, gdp, consumer_sentiment
FROM fact_sales JOIN in_force USING (date_id) LEFT JOIN dim_vehicle USING (vehicle_id)
WHERE full_date IS NOT NULL
