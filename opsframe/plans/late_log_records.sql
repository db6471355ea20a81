-- Records per job and day, and those shipped over an hour late.
SELECT job, CAST(ts AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE shipped_at > ts + INTERVAL 3600 SECOND) AS late
FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records) GROUP BY 1, 2
