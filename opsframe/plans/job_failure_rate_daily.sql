-- Runs, failures and failure rate per job and day.
WITH c AS (SELECT *, regexp_matches(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z') AS ok, regexp_matches(message, '^Error in ([\p{L}\p{Nd}_]+): ') AS bad
           FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records)),
runs AS (SELECT job, run_ts, coalesce(arg_max(ok, line_no) FILTER (WHERE ok OR bad), false) AS succeeded
         FROM c GROUP BY job, run_ts)
SELECT job, CAST(run_ts AS DATE) AS day, count(*) AS runs, count(*) FILTER (WHERE NOT succeeded) AS failed,
       (count(*) FILTER (WHERE NOT succeeded)) / count(*) AS failure_rate
FROM runs GROUP BY 1, 2
