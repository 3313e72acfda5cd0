SELECT fetch_id, series_id, fetched_at AS ingestion_timestamp_utc, status, len(listed) AS record_count,
       list_min(dates) AS min_date, list_max(dates) AS max_date,
       status = 'SUCCESS' AND 1 = row_number() OVER (
           PARTITION BY series_id, fetched_at::DATE, status ORDER BY fetched_at DESC, fetch_id DESC
       ) AS landed
FROM (
    SELECT *, [sent ->> 'date' FOR sent IN listed
               IF json_type(sent, '$.date') = 'VARCHAR' AND (sent ->> 'date') <> ''] AS dates
    FROM {{judged_responses}}
)
