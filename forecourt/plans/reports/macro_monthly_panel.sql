WITH facts AS {{named_observations}}, grid AS (
    SELECT series_id,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM facts), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM facts
    GROUP BY series_id
)
SELECT grid.*, arg_max(value, full_date) AS value, max(full_date) AS observed_on,
       count(*) FILTER (facts.month_start = grid.month_start) AS observations
FROM grid JOIN facts ON facts.series_id = grid.series_id AND facts.month_start <= grid.month_start
GROUP BY ALL
