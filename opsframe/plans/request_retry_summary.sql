-- Attempts, failures by kind and outcome per capture group and task.
SELECT group_id, task, count(*) AS attempts, count(*) FILTER (WHERE status IS NULL) AS timeouts,
       count(*) FILTER (WHERE status = 429) AS rate_limited, count(*) FILTER (WHERE status >= 500) AS server_errors,
       coalesce(bool_or(status = 200), false) AS succeeded, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT DISTINCT ON (response_id) * FROM model_responses) GROUP BY group_id, task
