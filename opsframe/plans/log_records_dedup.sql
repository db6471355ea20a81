-- One row per run line.
SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records
