-- Lines and first-to-last seconds per run.
SELECT job, run_ts, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(date_diff('second', min(ts), max(ts)) AS BIGINT) AS duration_s
FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records) GROUP BY job, run_ts
