-- Folder name of each raw job name.
SELECT job, CASE WHEN trim(d) = '' THEN 'default' ELSE trim(d) END AS job_dir
FROM (SELECT DISTINCT job, regexp_replace(job, '[^\p{L}\p{N}_-]', '', 'g') AS d FROM log_records)
