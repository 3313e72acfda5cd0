SELECT fetched_at::DATE AS fetch_day,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'NO_NEW_DATA') AS no_new_data,
       count(*) FILTER (status = 'FAILED') AS failed,
       sum(len(listed))::BIGINT AS records,
       failed / count(*) AS failure_rate,
       max(fetched_at) AS last_fetched_at
FROM {{judged_responses}}
GROUP BY fetch_day
