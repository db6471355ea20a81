-- Tokens used per service account and day.
SELECT account_id, CAST(sent_at AS DATE) AS day, count(*) AS calls,
       sum(TRY_CAST(json_extract_string(body, '$.usage.prompt_tokens') AS BIGINT)) AS prompt_tokens,
       sum(TRY_CAST(json_extract_string(body, '$.usage.completion_tokens') AS BIGINT)) AS completion_tokens,
       sum(TRY_CAST(json_extract_string(body, '$.usage.total_tokens') AS BIGINT)) AS total_tokens
FROM (SELECT DISTINCT ON (response_id) * FROM model_responses) WHERE status = 200 AND json_valid(body) GROUP BY 1, 2
