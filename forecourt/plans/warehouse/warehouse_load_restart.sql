SELECT table_name, rows_before, rows_before + rows_added AS rows_after,
       rows_after AS distinct_ids, rows_before AS rows_unchanged
FROM {{warehouse_growth}}
