SELECT file_path,
       strftime(received_at, 'year=%Y/month=%m/day=%d') AS landing_folder,
       string_split(file_path, '/')[-1] AS file_name,
       received_at AS ingestion_timestamp_utc,
       strlen(body) AS file_size_bytes,
       if(document IS NULL, NULL, coalesce(len(listed), 0)) AS record_count,
       row_number() OVER (ORDER BY received_at DESC, file_path DESC) = 1 AS is_latest
FROM {{record_documents}}
