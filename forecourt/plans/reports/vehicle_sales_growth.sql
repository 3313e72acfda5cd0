WITH monthly AS (SELECT vehicle_id, month_start, sum(units_sold)::BIGINT AS units FROM {{named_sales}} GROUP BY ALL)
SELECT now.*,
       (sum(other.units) FILTER (year(other.month_start) = year(now.month_start)))::BIGINT AS year_to_date,
       (sum(other.units) FILTER (other.month_start > now.month_start - INTERVAL 1 YEAR))::BIGINT AS trailing_year,
       max(other.units) FILTER (other.month_start = now.month_start - INTERVAL 1 YEAR) AS prior_year_units,
       if(prior_year_units > 0, (now.units - prior_year_units) / prior_year_units, NULL) AS growth
FROM monthly AS now
JOIN monthly AS other ON other.vehicle_id = now.vehicle_id
                     AND other.month_start BETWEEN now.month_start - INTERVAL 1 YEAR AND now.month_start
GROUP BY now.vehicle_id, now.month_start, now.units
