SELECT rule_no, rule, (SELECT count(*) FROM stg_recalls) AS rows_checked, violations, violations = 0 AS passed
FROM (VALUES
    (1, 'not_empty', (SELECT (count(*) = 0)::BIGINT FROM stg_recalls)),
    (2, 'has_year_column', (SELECT 1 - count(*) FROM (DESCRIBE stg_recalls) WHERE column_name = 'year')),
    (3, 'no_duplicate_rows', (SELECT count(*) FROM (FROM stg_recalls EXCEPT ALL SELECT DISTINCT * FROM stg_recalls)))
) AS rules(rule_no, rule, violations)
