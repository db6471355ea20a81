-- Log files older than 30 days before 2024-02-15.
SELECT path, modified_at, modified_at < TIMESTAMP '2024-02-15 00:00:00' - INTERVAL 30 DAY AS expired
FROM log_files
