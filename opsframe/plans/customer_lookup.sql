-- Customers named by PUT and DELETE requests, and the keys not found.
WITH keys AS (SELECT DISTINCT id FROM customer_requests
              WHERE method IN ('PUT', 'DELETE') AND id IS NOT NULL)
SELECT k.id, c.id IS NOT NULL AS found, c.name, c.country_of_birth, c.country_of_residence, c.segment
FROM keys k LEFT JOIN customers c ON c.id = k.id
