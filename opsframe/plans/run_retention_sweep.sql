-- Runs whose last record is older than 30 days before 2024-02-15.
SELECT job, run_ts, max(ts) AS last_ts,
       max(ts) < TIMESTAMP '2024-02-15 00:00:00' - INTERVAL 30 DAY AS expired
FROM log_records GROUP BY job, run_ts
