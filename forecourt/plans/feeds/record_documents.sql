-- Every record file with its document, null if it is malformed, and its list, null if it has none.
SELECT file_path, make_timestamp(epoch_us(received_at)) AS received_at, body, document,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN json_type(document, '$.results') = 'ARRAY' THEN json_extract(document, '$.results[*]')
            WHEN json_type(document, '$.Results') = 'ARRAY' THEN json_extract(document, '$.Results[*]')
       END AS listed
FROM (SELECT *, try_cast(body AS JSON) AS document FROM record_files)
WHERE file_path LIKE '%.json' AND file_path NOT LIKE '%.metadata.json'
