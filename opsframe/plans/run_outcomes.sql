-- Per run: lines, ended calls, and whether the last ended call succeeded.
WITH c AS (SELECT *, regexp_matches(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z') AS ok, regexp_matches(message, '^Error in ([\p{L}\p{Nd}_]+): ') AS bad
           FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records))
SELECT job, run_ts, count(*) AS lines, count(*) FILTER (WHERE ok OR bad) AS ended_calls,
       coalesce(arg_max(ok, line_no) FILTER (WHERE ok OR bad), false) AS succeeded
FROM c GROUP BY job, run_ts
