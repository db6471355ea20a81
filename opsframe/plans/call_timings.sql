-- Call starts, finishes, errors and reported seconds per job and function.
WITH c AS (
    SELECT job,
           CASE WHEN regexp_matches(message, '^Starting ([\p{L}\p{Nd}_]+)\.\.\.\z') THEN 'start'
                WHEN regexp_matches(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z') THEN 'success'
                WHEN regexp_matches(message, '^Error in ([\p{L}\p{Nd}_]+): ') THEN 'failure' END AS call,
           coalesce(nullif(regexp_extract(message, '^Starting ([\p{L}\p{Nd}_]+)\.\.\.\z', 1), ''), nullif(regexp_extract(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z', 1), ''),
                    nullif(regexp_extract(message, '^Error in ([\p{L}\p{Nd}_]+): ', 1), '')) AS fn,
           CAST(nullif(regexp_extract(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z', 3), '') AS DECIMAL(18, 3)) AS seconds
    FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records)
)
SELECT job, fn, count(*) FILTER (WHERE call = 'start') AS starts,
       count(*) FILTER (WHERE call = 'success') AS finished,
       count(*) FILTER (WHERE call = 'failure') AS errors,
       CAST(sum(seconds) AS DECIMAL(18, 3)) AS total_seconds, max(seconds) AS max_seconds
FROM c WHERE call IS NOT NULL GROUP BY job, fn
