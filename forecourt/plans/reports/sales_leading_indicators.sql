SELECT series_id, lag_months, count(*) AS months,
       if(count(DISTINCT value) > 1 AND count(DISTINCT units) > 1, corr(value, units), NULL) AS correlation
FROM (
    SELECT *, unnest([0, 1, 3, 6]) AS lag_months
    FROM (SELECT month_start, sum(units_sold) AS units FROM {{named_sales}} GROUP BY ALL)
) AS market
JOIN (SELECT series_id, month_start, arg_max(value, full_date) AS value FROM {{named_observations}} GROUP BY ALL)
    AS monthly ON monthly.month_start = market.month_start - to_months(lag_months)
GROUP BY series_id, lag_months
HAVING count(*) >= 24
