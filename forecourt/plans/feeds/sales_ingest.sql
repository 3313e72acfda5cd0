SELECT file_path,
       strftime(make_timestamp(epoch_us(received_at)), 'year=%Y/month=%m/day=%d') AS landing_folder,
       string_split(file_path, '/')[-1] AS file_name,
       'used_cars_csv' AS source,
       make_timestamp(epoch_us(received_at)) AS ingestion_timestamp_utc,
       strlen(body) AS file_size_bytes,
       len(rows) AS record_count
FROM {{sheet_rows}}
