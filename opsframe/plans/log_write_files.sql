-- Line texts of the records filed as logs.
SELECT job_dir, run_id, line_no, line FROM (SELECT job, run_ts, line_no,
       CASE WHEN trim(regexp_replace(job, '[^\p{L}\p{N}_-]', '', 'g')) = '' THEN 'default'
            ELSE trim(regexp_replace(job, '[^\p{L}\p{N}_-]', '', 'g')) END AS job_dir,
       strftime(run_ts, '%Y%m%d_%H%M%S') AS run_id,
       concat_ws(' | ', strftime(ts, '%Y-%m-%d %H:%M:%S'), level, message) AS line
FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records) WHERE level <> 'DEBUG')
