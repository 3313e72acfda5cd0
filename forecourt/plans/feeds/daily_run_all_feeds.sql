WITH run_sales AS {{sales_staged_by_run}},
     run_series AS {{series_staged_by_run}},
     run_recalls AS {{recalls_staged_by_run}}
SELECT *, rows_before + rows_added AS rows_after
FROM (
    SELECT 'stg_sales' AS table_name, count(*) AS rows_before,
           greatest((SELECT count(*) FROM run_sales) - count(*), 0) AS rows_added
    FROM stg_sales
    UNION ALL
    SELECT 'stg_series', count(*), greatest((SELECT count(*) FROM run_series) - count(*), 0) FROM stg_series
    UNION ALL
    SELECT 'stg_recalls', count(*), greatest((SELECT count(*) FROM run_recalls) - count(*), 0) FROM stg_recalls
    UNION ALL
    FROM (
        WITH stg_sales AS (FROM run_sales), stg_series AS (FROM run_series), stg_recalls AS (FROM run_recalls)
        FROM {{warehouse_growth}}
    )
)
