SELECT vehicle_id, first(vehicle_id) OVER spelling AS standard_id, first(make) OVER spelling AS standard_make,
       first(model) OVER spelling AS standard_model, count(*) OVER spelling AS spellings
FROM (SELECT *, (SELECT count(*) FROM fact_sales WHERE vehicle_id = v.vehicle_id) AS facts FROM dim_vehicle AS v)
WINDOW spelling AS (
    PARTITION BY [trim(regexp_replace(lower(name), '[\pZ\t-\r\x{85}-]+', ' ', 'g')) FOR name IN [make, model]],
                 if(make IS NULL OR model IS NULL, vehicle_id, NULL)
    ORDER BY facts DESC, vehicle_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
