-- The twenty slowest successful calls.
WITH s AS (
    SELECT job, run_ts, line_no, regexp_extract(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z', 1) AS fn,
           CAST(regexp_extract(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z', 3) AS DECIMAL(18, 3)) AS seconds
    FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records) WHERE regexp_matches(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z')
)
SELECT CAST(row_number() OVER (ORDER BY seconds DESC, job, run_ts, line_no) AS INTEGER) AS rank,
       job, run_ts, line_no, fn, seconds
FROM s ORDER BY seconds DESC, job, run_ts, line_no LIMIT 20
