-- Failed API calls per job and logged status code.
SELECT job, CAST(nullif(regexp_extract(message, '^Failed API call: ([0-9]{3})', 1), '') AS INTEGER) AS code,
       count(*) AS failures
FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records) WHERE starts_with(message, 'Failed API call: ') GROUP BY 1, 2
