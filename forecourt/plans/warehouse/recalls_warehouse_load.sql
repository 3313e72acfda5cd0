-- Without the new ids.
SELECT DISTINCT ON (make, model, recall_id) make, model, recall_id, year
FROM stg_recalls AS staged(make, model)
WHERE make IS NOT NULL AND model IS NOT NULL AND NOT EXISTS (
    FROM fact_recalls JOIN dim_vehicle USING (vehicle_id)
    WHERE make = staged.make AND model = staged.model AND recall_id IS NOT DISTINCT FROM staged.recall_id
)
ORDER BY ingestion_date NULLS LAST, year NULLS LAST
