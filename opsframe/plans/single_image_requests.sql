-- One model request per image of a single-image task.
SELECT i.image_id, i.task,
       json_object('domainName', 'GenerativeAI', 'modelName', 'gpt-4o', 'modelPayload',
           json_object('messages', json_array(
               json_object('role', 'system', 'content', t.system_content),
               json_object('role', 'user', 'content', json_array(
                   json_object('image', to_base64(i.content)),
                   json_object('type', 'text', 'text', t.user_content)))),
               'temperature', 0.5, 'top_p', 0.95, 'max_tokens', 3000))::VARCHAR AS request
FROM (SELECT DISTINCT ON (image_id) * FROM images) i JOIN inspection_tasks t ON t.task = i.task
WHERE t.images_per_request = 1
