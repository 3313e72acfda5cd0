-- The staged sales that a run of the feed hands to the warehouse: none if it fails a gate.
SELECT * FROM (FROM stg_sales UNION ALL FROM {{sales_staging_load}})
WHERE (SELECT verdict FROM {{sales_validate}} WHERE is_latest) = 'PASSED'
  AND (SELECT min(units_sold) FROM {{sales_transform}}) >= 0
