SELECT recalls.*,
       count(*) FILTER (full_date < first_seen) AS facts_before,
       count(*) FILTER (full_date > first_seen) AS facts_after,
       avg(units_sold::DOUBLE) FILTER (full_date < first_seen) AS mean_before,
       avg(units_sold::DOUBLE) FILTER (full_date > first_seen) AS mean_after,
       if(mean_before > 0, mean_after / mean_before, NULL) AS ratio
FROM (
    SELECT vehicle_make, vehicle_model, recall_id, min(ingestion_date) AS first_seen
    FROM stg_recalls
    WHERE COLUMNS(* EXCLUDE (year)) IS NOT NULL
    GROUP BY ALL
) AS recalls
LEFT JOIN {{named_sales}} ON make = vehicle_make AND model = vehicle_model
                         AND abs(date_diff('month', first_seen, full_date)) BETWEEN 1 AND 3
GROUP BY vehicle_make, vehicle_model, recall_id, first_seen
