WITH cleaned AS (
    SELECT file_path, record_no,
           list((field, text_value, number_value, if(list_size IS NULL, NULL, value::VARCHAR)) ORDER BY field)
               AS fields
    FROM {{records_flatten_fields}} JOIN {{record_leaves}} USING (file_path, record_no, field)
    WHERE field <> 'year'
    GROUP BY ALL
)
SELECT file_path, document IS NOT NULL AS readable,
       count(record_no) AS rows_before,
       count(DISTINCT coalesce(fields, [])) FILTER (record_no IS NOT NULL) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM {{record_documents}}
LEFT JOIN {{record_objects}} USING (file_path)
LEFT JOIN cleaned USING (file_path, record_no)
GROUP BY file_path, readable
