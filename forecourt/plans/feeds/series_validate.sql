SELECT series_id,
       count(*) FILTER (is_payload) AS payloads,
       count(*) FILTER (is_payload AND status = 'FAILED') AS malformed,
       sum(len(listed))::BIGINT AS observations,
       count(*) FILTER (len(listed) > 0 AND NOT list_contains(names, 'date')) AS lacking_date,
       count(*) FILTER (len(listed) > 0 AND NOT list_contains(names, 'value')) AS lacking_value,
       CASE WHEN payloads = 0 THEN 'NO_FILES'
            WHEN malformed > 0 THEN 'MALFORMED'
            WHEN lacking_date > 0 OR lacking_value > 0 THEN 'MISSING_COLUMNS'
            WHEN observations = 0 THEN 'EMPTY' ELSE 'PASSED' END AS verdict
FROM (SELECT *, flatten([json_keys(sent) FOR sent IN listed]) AS names FROM {{judged_responses}})
GROUP BY series_id
