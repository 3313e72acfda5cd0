SELECT file_path, record_no, field,
       if(NOT is_number AND kind <> 'ARRAY', text, NULL) AS text_value,
       if(is_number AND text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
          AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS number_value,
       if(NOT is_number AND kind = 'ARRAY', json_array_length(value)::INT, NULL) AS list_size
FROM (
    SELECT *, json_type(value) AS kind,
           regexp_matches(field, 'rating|score|year') OR kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           regexp_replace(value ->> '$', '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS text
    FROM {{record_leaves}}
)
WHERE text_value IS NOT NULL OR number_value IS NOT NULL OR list_size IS NOT NULL
