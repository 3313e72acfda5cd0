SELECT *,
       CASE WHEN malformed_files > 0 THEN 'MALFORMED' WHEN record_count = 0 THEN 'EMPTY' ELSE 'PASSED' END
           AS verdict,
       CASE WHEN sum(malformed_files) OVER () > 0 THEN 'MALFORMED'
            WHEN sum(record_count) OVER () = 0 THEN 'EMPTY' ELSE 'PASSED' END AS feed_verdict
FROM (
    SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder,
           count(*) AS file_count,
           count(*) FILTER (document IS NULL) AS malformed_files,
           coalesce(sum(len(listed)), 0)::BIGINT AS record_count
    FROM {{record_documents}}
    GROUP BY ALL
)
