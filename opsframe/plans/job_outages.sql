-- Unbroken series of failed runs per job, the run that ended them and the error that began them.
WITH ends AS (
    SELECT job, run_ts, line_no, message,
           regexp_matches(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z') AS ok,
           regexp_matches(message, '^Error in ([\p{L}\p{Nd}_]+): ') AS bad
    FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records)),
runs AS (
    SELECT job, run_ts, coalesce(arg_max(ok, line_no) FILTER (WHERE ok OR bad), false) AS succeeded,
           arg_max(message, line_no) FILTER (WHERE ok OR bad) AS last_end
    FROM ends GROUP BY job, run_ts),
numbered AS (
    SELECT *, count(*) FILTER (WHERE succeeded) OVER (PARTITION BY job ORDER BY run_ts) AS outage,
           lead(run_ts) OVER (PARTITION BY job ORDER BY run_ts) AS next_run
    FROM runs),
outages AS (
    SELECT job, min(run_ts) AS first_run, max(run_ts) AS last_run, count(*) AS failed_runs,
           arg_max(struct_pack(t := next_run), run_ts).t AS recovered_at,
           arg_min(struct_pack(m := last_end), run_ts).m AS last_end
    FROM numbered WHERE NOT succeeded GROUP BY job, outage)
SELECT job, first_run, last_run, failed_runs, recovered_at,
       nullif(regexp_extract(last_end, '^Error in ([\p{L}\p{Nd}_]+): ', 1), '') AS fn,
       regexp_replace(last_end, '^Error in ([\p{L}\p{Nd}_]+): ', '') AS error
FROM outages
