SELECT vehicle_make, vehicle_model, recall_id, year, min(ingestion_date) AS ingestion_date
FROM {{records_transform}} AS batch
WHERE NOT EXISTS (
    FROM stg_recalls AS staged
    WHERE staged.vehicle_make IS NOT DISTINCT FROM batch.vehicle_make
      AND staged.vehicle_model IS NOT DISTINCT FROM batch.vehicle_model
      AND staged.recall_id IS NOT DISTINCT FROM batch.recall_id
      AND staged.year = batch.year
)
GROUP BY ALL
