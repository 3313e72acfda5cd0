-- Every record with its place in its file.
SELECT file_path, received_at::DATE AS ingestion_date,
       generate_subscripts(objects, 1)::INT AS record_no, unnest(objects) AS record
FROM (
    SELECT *, [one FOR one IN coalesce(listed, if(list_has_any(json_keys(document), ['results', 'Results']),
                                                  [], [document]))
               IF json_type(one) = 'OBJECT'] AS objects
    FROM {{record_documents}}
)
