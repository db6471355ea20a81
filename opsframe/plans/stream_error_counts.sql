-- Distinct ERROR and CRITICAL records per job and ten-minute window of event time.
SELECT job, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS errors
FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records)
WHERE level IN ('ERROR', 'CRITICAL')
GROUP BY 1, 2
