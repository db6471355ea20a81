-- Distinct records at INFO or above.
SELECT * FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records) WHERE level IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL')
