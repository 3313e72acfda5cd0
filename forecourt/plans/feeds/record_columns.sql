-- Every record, repeats included, with its usual fields as cleaned columns.
SELECT file_path,
       max(text_value) FILTER (name = 'vehicle_make') AS vehicle_make,
       max(text_value) FILTER (name = 'vehicle_model') AS vehicle_model,
       max(text_value) FILTER (name = 'recall_id') AS recall_id,
       max(number_value) FILTER (name = 'model_year') AS model_year,
       max(text_value) FILTER (name = 'component') AS component,
       max(text_value) FILTER (name = 'summary') AS summary,
       max(text_value) FILTER (name = 'remedy_action') AS remedy_action,
       max(coalesce(number_value, try_cast(regexp_extract(text_value, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)))
           FILTER (name = 'units_affected') AS units_affected,
       max(number_value) FILTER (name = 'safety_rating') AS safety_rating,
       max(number_value) FILTER (name = 'safety_score') AS safety_score,
       max(text_value) FILTER (name = 'manufacturer_name') AS manufacturer_name,
       max(text_value) FILTER (name = 'manufacturer_site_country') AS manufacturer_site_country,
       coalesce(try_cast(regexp_extract(regexp_extract('/' || file_path, '/year=([^/]*)/', 1), '^[+-]?\d+$') AS INT),
                0) AS year,
       ingestion_date
FROM {{record_objects}}
LEFT JOIN (SELECT *, replace(field, '.', '_') AS name FROM {{records_flatten_fields}}) USING (file_path, record_no)
GROUP BY file_path, record_no, ingestion_date
