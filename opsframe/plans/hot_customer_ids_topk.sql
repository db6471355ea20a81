-- The ten ids most targeted by PUT and DELETE requests.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM customer_requests) WHERE rn = 1),
c AS (SELECT id, count(*) AS requests FROM r
      WHERE method IN ('PUT', 'DELETE') AND id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, id) AS INTEGER) AS rank, id, requests
FROM c ORDER BY requests DESC, id LIMIT 10
