-- Per capture site: groups, images, empty images, answered and pending (group, task) pairs,
-- attempts and mean latency of successful calls for those pairs.
WITH img AS (
    SELECT DISTINCT ON (image_id) image_id, group_id, task, octet_length(content) AS size,
           CASE WHEN regexp_matches(path, '^captures/([^/]+)/') THEN regexp_extract(path, '^captures/([^/]+)/', 1) END AS site
    FROM images
), per_site AS (
    SELECT site, count(DISTINCT group_id) AS groups, count(*) AS images,
           count(*) FILTER (WHERE size = 0) AS empty_images
    FROM img GROUP BY site
), work AS (
    SELECT DISTINCT i.site, i.group_id, i.task FROM img i JOIN inspection_tasks t ON t.task = i.task
), resp AS (
    SELECT DISTINCT ON (response_id) * FROM model_responses
), tried AS (
    SELECT group_id, task, count(*) AS attempts, bool_or(status = 200) AS answered,
           sum(latency_ms) FILTER (WHERE status = 200) AS ok_ms,
           count(latency_ms) FILTER (WHERE status = 200) AS ok_n
    FROM resp GROUP BY group_id, task
), done AS (
    SELECT w.site, count(*) FILTER (WHERE coalesce(answered, false)) AS answered_groups,
           count(*) FILTER (WHERE NOT coalesce(answered, false)) AS pending_groups,
           coalesce(sum(attempts), 0) AS attempts, sum(ok_ms) / sum(ok_n) AS mean_latency_ms
    FROM work w LEFT JOIN tried t USING (group_id, task) GROUP BY w.site
)
SELECT p.site, CAST(p.groups AS BIGINT) AS groups, CAST(p.images AS BIGINT) AS images,
       CAST(p.empty_images AS BIGINT) AS empty_images,
       CAST(coalesce(d.answered_groups, 0) AS BIGINT) AS answered_groups,
       CAST(coalesce(d.pending_groups, 0) AS BIGINT) AS pending_groups,
       CAST(coalesce(d.attempts, 0) AS BIGINT) AS attempts,
       CAST(d.mean_latency_ms AS DOUBLE) AS mean_latency_ms
FROM per_site p LEFT JOIN done d ON d.site IS NOT DISTINCT FROM p.site
