-- Functions with more starts than ends in runs whose last record is over an hour older than the last of all.
WITH r AS (
    SELECT job, run_ts, ts,
           nullif(regexp_extract(message, '^Starting ([\p{L}\p{Nd}_]+)\.\.\.\z', 1), '') AS started,
           coalesce(nullif(regexp_extract(message, '^Finished ([\p{L}\p{Nd}_]+)(, took| in) ([0-9]+\.[0-9]+) seconds\z', 1), ''),
                    nullif(regexp_extract(message, '^Error in ([\p{L}\p{Nd}_]+): ', 1), '')) AS ended
    FROM (SELECT DISTINCT ON (job, run_ts, line_no) * FROM log_records)
),
runs AS (SELECT job, run_ts, max(ts) AS last_ts FROM r GROUP BY ALL)
SELECT job, run_ts, coalesce(started, ended) AS fn, count(started) - count(ended) AS open_calls, any_value(last_ts) AS last_ts
FROM r JOIN runs USING (job, run_ts)
WHERE last_ts < (SELECT max(ts) FROM r) - INTERVAL 3600 SECONDS AND coalesce(started, ended) IS NOT NULL
GROUP BY job, run_ts, fn HAVING count(started) > count(ended)
