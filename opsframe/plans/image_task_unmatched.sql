-- Images whose task is missing or unknown.
SELECT image_id, group_id, task, CASE WHEN task IS NULL THEN 'no_task' ELSE 'unknown_task' END AS reason
FROM (SELECT DISTINCT ON (image_id) * FROM images) i WHERE NOT EXISTS (SELECT 1 FROM inspection_tasks t WHERE t.task = i.task)
