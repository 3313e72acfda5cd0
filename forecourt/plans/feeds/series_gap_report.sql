WITH steps AS (
    SELECT series_id, lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date) AS last_before,
           observation_date AS first_after, (first_after - last_before)::INT AS gap_days
    FROM (
        SELECT DISTINCT series_id, observation_date FROM stg_series
        WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL
    )
)
SELECT * FROM steps
JOIN (
    SELECT series_id, list(gap_days ORDER BY gap_days)[(count(*) + 1) // 2] AS usual_days
    FROM steps WHERE gap_days IS NOT NULL GROUP BY series_id
) USING (series_id)
WHERE gap_days > 1.5 * usual_days AND gap_days > 3
