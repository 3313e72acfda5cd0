SELECT snapshot,
       count(*) AS file_count,
       sum(len(rows))::BIGINT AS row_count,
       count(*) FILTER (NOT list_has_all(header, ['Make', 'Model'])) AS files_missing_columns,
       CASE WHEN row_count = 0 THEN 'EMPTY'
            WHEN files_missing_columns > 0 THEN 'MISSING_COLUMNS' ELSE 'PASSED' END AS verdict,
       snapshot = max(snapshot) OVER () AS is_latest
FROM {{sheet_rows}}
GROUP BY snapshot
