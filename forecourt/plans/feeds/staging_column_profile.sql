WITH cells AS (
    SELECT 'stg_sales' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sales) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'stg_series', *
    FROM (
        SELECT COLUMNS(* EXCLUDE (value))::VARCHAR, nullif((value + 0.0)::VARCHAR, 'nan') AS value FROM stg_series
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'stg_recalls', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_recalls) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name,
       count(cells.table_name) AS row_count,
       count(cells.table_name) - count(cell) AS nulls,
       count(DISTINCT cell) AS distinct_values,
       if(data_type = 'VARCHAR', count(*) FILTER (cell SIMILAR TO '[\pZ\t-\r\x{85}]*'), NULL) AS blanks,
       count(*) FILTER (regexp_matches(cell, '^$|^[\pZ\t-\r\x{85}]|[\pZ\t-\r\x{85}]$')) - blanks AS padded
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('stg_sales', 'stg_series', 'stg_recalls')
GROUP BY table_name, column_name, data_type
