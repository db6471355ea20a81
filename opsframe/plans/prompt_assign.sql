-- Matched images with the prompts of their task.
SELECT i.image_id, i.group_id, i.pos, i.task, t.images_per_request, t.system_content, t.user_content
FROM (SELECT DISTINCT ON (image_id) * FROM images) i JOIN inspection_tasks t ON t.task = i.task
