WITH facts AS {{named_observations}}
SELECT now.series_id, now.full_date, now.value, previous.value AS previous_value,
       if(year_ago.full_date >= now.year_ago_day - 6, year_ago.value, NULL) AS year_ago_value,
       100 * (now.value - previous_value) / nullif(abs(previous_value), 0) AS change_pct,
       100 * (now.value - year_ago_value) / nullif(abs(year_ago_value), 0) AS yearly_pct
FROM (SELECT *, (full_date - INTERVAL 1 YEAR)::DATE AS year_ago_day FROM facts) AS now
ASOF LEFT JOIN facts AS previous ON previous.series_id = now.series_id AND previous.full_date < now.full_date
ASOF LEFT JOIN facts AS year_ago ON year_ago.series_id = now.series_id AND year_ago.full_date <= now.year_ago_day
