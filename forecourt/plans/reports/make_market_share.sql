WITH shares AS (
    SELECT *, units / nullif(sum(units) OVER (PARTITION BY month_start), 0) AS share,
           (rank() OVER (PARTITION BY month_start ORDER BY units DESC))::INT AS market_rank
    FROM (
        SELECT month_start, make, sum(units_sold)::BIGINT AS units
        FROM {{named_sales}} WHERE make IS NOT NULL GROUP BY ALL
    )
)
SELECT now.*, before.share AS prior_year_share
FROM shares AS now
LEFT JOIN shares AS before ON before.make = now.make AND before.month_start = now.month_start - INTERVAL 1 YEAR
