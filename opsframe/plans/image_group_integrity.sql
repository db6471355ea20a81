-- Capture groups that are not a complete, ordered set of their task's size.
WITH i AS (SELECT i.*, t.images_per_request AS ipr FROM (SELECT DISTINCT ON (image_id) * FROM images) i LEFT JOIN inspection_tasks t ON t.task = i.task),
g AS (
    SELECT group_id, count(*) AS images,
           CASE WHEN count(*) FILTER (WHERE ipr IS NULL) = 0 AND min(task) = max(task) THEN max(ipr) END AS expected,
           list_sort(list(pos)) = range(1, count(*) + 1) AS ordered
    FROM i GROUP BY group_id
)
SELECT group_id, CAST(images AS BIGINT) AS images, CAST(expected AS INTEGER) AS expected,
       CASE WHEN expected IS NULL THEN 'no_task' WHEN images <> expected THEN 'size_mismatch'
            ELSE 'bad_positions' END AS problem
FROM g WHERE expected IS NULL OR images <> expected OR NOT ordered
