-- Every field of every record that holds neither an object nor null.
WITH RECURSIVE nodes AS (
    SELECT file_path, record_no, ingestion_date, NULL::VARCHAR AS field, record AS value FROM {{record_objects}}
    UNION ALL
    SELECT file_path, record_no, ingestion_date, concat_ws('.', field, lower(member.key)), member.value
    FROM (
        SELECT * EXCLUDE (value), unnest(map_entries(value::MAP(VARCHAR, JSON))) AS member
        FROM nodes
        WHERE json_type(value) = 'OBJECT'
    )
)
SELECT * FROM nodes WHERE json_type(value) NOT IN ('OBJECT', 'NULL')
