-- Capture groups and tasks of matched images with no successful response yet.
WITH c AS (SELECT DISTINCT i.group_id, i.task FROM images i JOIN inspection_tasks t ON t.task = i.task),
r AS (SELECT group_id, task, count(*) AS attempts, bool_or(status = 200) AS answered FROM (SELECT DISTINCT ON (response_id) * FROM model_responses) GROUP BY 1, 2)
SELECT c.group_id, c.task, CAST(coalesce(r.attempts, 0) AS BIGINT) AS attempts
FROM c LEFT JOIN r USING (group_id, task) WHERE NOT coalesce(r.answered, false)
