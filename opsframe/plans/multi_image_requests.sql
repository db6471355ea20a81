-- One model request per capture group of a multi-image task, images by pos then id.
WITH g AS (
    SELECT i.group_id, i.task, count(*) AS n,
           list(json_object('image', to_base64(i.content)) ORDER BY i.pos, i.image_id) AS parts
    FROM (SELECT DISTINCT ON (image_id) * FROM images) i JOIN inspection_tasks t ON t.task = i.task
    WHERE t.images_per_request > 1
    GROUP BY i.group_id, i.task
)
SELECT g.group_id, g.task, CAST(g.n AS INTEGER) AS image_count,
       json_object('domainName', 'GenerativeAI', 'modelName', 'gpt-4o', 'modelPayload',
           json_object('messages', json_array(
               json_object('role', 'system', 'content', t.system_content),
               json_object('role', 'user', 'content',
                   to_json(list_concat(g.parts, [json_object('type', 'text', 'text', t.user_content)])))),
               'temperature', 0.5, 'top_p', 0.95, 'max_tokens', 3000))::VARCHAR AS request
FROM g JOIN inspection_tasks t ON t.task = g.task
