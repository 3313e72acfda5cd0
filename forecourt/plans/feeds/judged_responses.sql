-- Every response with its status and the list of its observations.
SELECT fetch_id, series_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, is_payload, listed,
       CASE WHEN document IS NULL THEN 'FAILED' WHEN len(listed) > 0 THEN 'SUCCESS' ELSE 'NO_NEW_DATA' END
           AS status
FROM (
    SELECT *, if(json_type(document, '$.observations') = 'ARRAY', json_extract(document, '$.observations[*]'), [])
                  AS listed
    FROM (
        SELECT *,
               coalesce(http_status < 400 AND body IS NOT NULL, false) AS is_payload,
               if(is_payload AND json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL)
                   AS document
        FROM series_responses
    )
)
