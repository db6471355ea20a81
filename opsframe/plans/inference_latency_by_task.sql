-- Calls, outcomes and successful-call latency per task.
SELECT task, count(*) AS calls, count(*) FILTER (WHERE status = 200) AS ok,
       count(*) - count(*) FILTER (WHERE status = 200) AS failed,
       avg(latency_ms) FILTER (WHERE status = 200) AS mean_latency_ms,
       max(latency_ms) FILTER (WHERE status = 200) AS max_latency_ms
FROM (SELECT DISTINCT ON (response_id) * FROM model_responses) GROUP BY task
