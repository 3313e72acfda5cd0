-- Without the new ids.
SELECT full_date, series_id, min(value) AS value
FROM stg_series AS staged(full_date)
ANTI JOIN (FROM fact_macro JOIN dim_date USING (date_id) JOIN dim_indicator USING (indicator_id))
    USING (full_date, series_id)
WHERE full_date IS NOT NULL AND series_id IS NOT NULL
GROUP BY ALL
