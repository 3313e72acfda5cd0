-- The macro facts that have a date, a series and a finite value.
SELECT series_id, full_date, date_trunc('month', full_date)::DATE AS month_start, value
FROM fact_macro JOIN dim_date USING (date_id) JOIN dim_indicator USING (indicator_id)
WHERE full_date IS NOT NULL AND series_id IS NOT NULL AND isfinite(value)
