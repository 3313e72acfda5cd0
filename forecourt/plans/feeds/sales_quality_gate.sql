SELECT rule_no, rule, (SELECT count(*) FROM stg_sales) AS rows_checked, violations, violations = 0 AS passed
FROM (VALUES
    (1, 'not_empty', (SELECT (count(*) = 0)::BIGINT FROM stg_sales)),
    (2, 'no_negative_units', (SELECT count(*) FROM stg_sales WHERE units_sold < 0)),
    (3, 'no_duplicate_rows', (SELECT count(*) FROM (FROM stg_sales EXCEPT ALL SELECT DISTINCT * FROM stg_sales)))
) AS rules(rule_no, rule, violations)
