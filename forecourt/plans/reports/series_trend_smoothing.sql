SELECT series_id, full_date, value,
       list_reduce(history, lambda smoothed, next_value: 0.3 * next_value + 0.7 * smoothed) AS smoothed
FROM (SELECT *, list(value) OVER (PARTITION BY series_id ORDER BY full_date) AS history FROM {{named_observations}})
