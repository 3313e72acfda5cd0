-- The staged recalls that a run of the feed hands to the warehouse: none if it fails a gate.
SELECT * FROM (FROM stg_recalls UNION ALL FROM {{recalls_staging_load}})
WHERE (SELECT sum(record_count) FROM {{records_validate}}) > 0 AND EXISTS (FROM {{record_objects}})
