SELECT series_id, count(*) AS observations,
       count(*) FILTER (has_date IS NOT TRUE) AS bad_date,
       count(*) FILTER (has_date) - any_value(kept) AS bad_value,
       any_value(kept) AS kept
FROM (
    SELECT series_id,
           (sent ->> 'date') SIMILAR TO '\d{4}-\d{2}-\d{2}' AND year(try_cast(sent ->> 'date' AS DATE)) > 0
               AS has_date,
           (SELECT count(*) FROM {{response_observations}} WHERE series_id = listing.series_id) AS kept
    FROM (SELECT series_id, unnest(listed) AS sent FROM {{judged_responses}}) AS listing
)
GROUP BY series_id
