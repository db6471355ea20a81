-- Log files with the job folder, run and kind read from their path.
WITH p AS (
    SELECT *, regexp_extract(path, '^logs/([^/]+)/([^/]+)_([0-9]{8}_[0-9]{6})\.log(\.1\.gz|\.gz)?$',
                             ['d', 'f', 'stamp', 'suffix']) AS m
    FROM log_files
), k AS (
    SELECT *, m.d <> '' AND m.d = m.f AS hit FROM p
)
SELECT path, CASE WHEN hit THEN m.d END AS job_dir,
       CASE WHEN hit THEN strptime(m.stamp, '%Y%m%d_%H%M%S') END AS run_ts,
       CASE WHEN NOT hit THEN 'other' WHEN m.suffix = '' THEN 'current'
            WHEN m.suffix = '.1.gz' THEN 'rotated' ELSE 'archived' END AS kind,
       length, modified_at
FROM k
