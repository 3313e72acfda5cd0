WITH leaves AS {{record_leaves}}
SELECT field, ingestion_date, records,
       (SELECT count(*) FROM leaves WHERE field = fields.field AND ingestion_date = days.ingestion_date) AS filled,
       first_seen, last_seen
FROM (SELECT field, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen FROM leaves GROUP BY ALL)
         AS fields,
     (SELECT ingestion_date, count(*) AS records FROM {{record_objects}} GROUP BY ALL) AS days
