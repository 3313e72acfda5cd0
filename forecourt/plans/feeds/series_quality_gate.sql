SELECT rule_no, rule, (SELECT count(*) FROM stg_series) AS rows_checked, violations, violations = 0 AS passed
FROM (VALUES
    (1, 'not_empty', (SELECT (count(*) = 0)::BIGINT FROM stg_series)),
    (2, 'no_null_values', (SELECT count(*) FROM stg_series WHERE value IS NULL OR isnan(value))),
    (3, 'not_all_zero', (SELECT (count(*) > 0 AND count(*) = count(*) FILTER (value = 0))::BIGINT FROM stg_series))
) AS rules(rule_no, rule, violations)
