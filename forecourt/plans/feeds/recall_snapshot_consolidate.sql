SELECT vehicle_make, vehicle_model, recall_id,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen, count(DISTINCT ingestion_date) AS days_seen,
       first(component ORDER BY ingestion_date DESC, component) FILTER (component <> '') AS component,
       first(summary ORDER BY ingestion_date DESC, summary) FILTER (summary <> '') AS summary,
       first(remedy_action ORDER BY ingestion_date DESC, remedy_action) FILTER (remedy_action <> '') AS remedy_action,
       first(units_affected ORDER BY ingestion_date DESC, units_affected) FILTER (isfinite(units_affected))
           AS units_affected,
       first(safety_rating ORDER BY ingestion_date DESC, safety_rating) FILTER (isfinite(safety_rating))
           AS safety_rating
FROM {{record_columns}}
WHERE vehicle_make <> '' AND vehicle_model <> '' AND recall_id <> ''
GROUP BY vehicle_make, vehicle_model, recall_id
