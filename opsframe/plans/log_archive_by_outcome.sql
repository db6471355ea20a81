-- Per run: whether it is archived (succeeded) and how many lines it writes.
WITH c AS (SELECT *, regexp_matches(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z') AS ok, regexp_matches(message, '^Error in ([\p{L}\p{Nd}_]+): ') AS bad
           FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records)),
runs AS (SELECT job, run_ts, coalesce(arg_max(ok, line_no) FILTER (WHERE ok OR bad), false) AS succeeded,
                count(*) FILTER (WHERE level <> 'DEBUG') AS lines
         FROM c GROUP BY job, run_ts)
SELECT CASE WHEN trim(regexp_replace(job, '[^\p{L}\p{N}_-]', '', 'g')) = '' THEN 'default'
            ELSE trim(regexp_replace(job, '[^\p{L}\p{N}_-]', '', 'g')) END AS job_dir,
       strftime(run_ts, '%Y%m%d_%H%M%S') AS run_id, succeeded AS archived, lines
FROM runs
