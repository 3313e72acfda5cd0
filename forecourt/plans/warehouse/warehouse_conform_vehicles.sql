WITH mapping AS {{vehicle_name_standardize}},
     facts AS (
         SELECT table_name, id, vehicle_id AS old_vehicle_id, other_key, coalesce(standard_id, vehicle_id) AS member
         FROM (
             SELECT 'fact_sales' AS table_name, id, vehicle_id, date_id::VARCHAR AS other_key FROM fact_sales
             UNION ALL SELECT 'fact_recalls', id, vehicle_id, recall_id FROM fact_recalls
         )
         LEFT JOIN mapping USING (vehicle_id)
     ),
     placed AS (
         SELECT *, row_number() OVER (PARTITION BY table_name, member, other_key ORDER BY member <> old_vehicle_id, id)
                       AS place
         FROM facts
     )
SELECT *, CASE WHEN vehicle_id IS NULL THEN 'DROPPED' WHEN vehicle_id = old_vehicle_id THEN 'KEPT' ELSE 'MOVED' END
              AS action
FROM (
    SELECT table_name, id, old_vehicle_id, if(member = old_vehicle_id OR place = 1, member, NULL) AS vehicle_id FROM placed
    UNION ALL SELECT 'dim_vehicle', vehicle_id, vehicle_id, if(vehicle_id = standard_id, vehicle_id, NULL) FROM mapping
)
