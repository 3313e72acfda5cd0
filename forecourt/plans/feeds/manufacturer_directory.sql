SELECT manufacturer_name AS manufacturer, nullif(manufacturer_site_country, '') AS country,
       count(DISTINCT nullif(vehicle_make, '')) AS makes, count(DISTINCT nullif(recall_id, '')) AS recalls,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen
FROM {{record_columns}}
WHERE manufacturer_name <> ''
GROUP BY ALL
