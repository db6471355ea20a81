-- Requests per day received, late by over an hour, or with no client time.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM customer_requests) WHERE rn = 1)
SELECT CAST(received_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE received_at > requested_at + INTERVAL 3600 SECOND) AS late,
       count(*) FILTER (WHERE requested_at IS NULL) AS unknown
FROM r GROUP BY 1
