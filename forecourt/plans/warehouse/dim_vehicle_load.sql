-- Without the ids.
SELECT make, model, 'stored' AS origin FROM dim_vehicle
UNION ALL
SELECT *, 'sales' FROM (SELECT vehicle_make, vehicle_model FROM stg_sales EXCEPT SELECT make, model FROM dim_vehicle)
UNION ALL
SELECT *, 'recalls'
FROM (
    SELECT vehicle_make, vehicle_model FROM stg_recalls
    EXCEPT SELECT vehicle_make, vehicle_model FROM stg_sales
    EXCEPT SELECT make, model FROM dim_vehicle
)
