-- Answer of the latest successful response per capture group and task.
WITH ok AS (SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM model_responses) WHERE status = 200 AND json_valid(body)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY group_id, task ORDER BY sent_at DESC, response_id DESC) AS rn FROM ok)
SELECT group_id, task, response_id, sent_at,
       json_extract_string(body, '$.choices[0].message.content') AS answer,
       json_extract_string(body, '$.choices[0].finish_reason') AS finish_reason,
       TRY_CAST(json_extract_string(body, '$.usage.total_tokens') AS BIGINT) AS total_tokens
FROM ranked WHERE rn = 1
