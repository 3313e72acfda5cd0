-- Without file_path, which depends on the order of arrival.
SELECT vehicle_make, vehicle_model, recall_id,
       EXISTS (FROM dim_vehicle WHERE make = vehicle_make AND model = vehicle_model) AS known_vehicle
FROM (
    SELECT vehicle_make, vehicle_model, recall_id FROM {{records_transform}}
    EXCEPT
    SELECT make, model, recall_id FROM fact_recalls JOIN dim_vehicle USING (vehicle_id)
)
WHERE vehicle_make <> '' AND vehicle_model <> '' AND recall_id <> ''
