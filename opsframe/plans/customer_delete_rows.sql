-- The snapshot without rows named by valid DELETEs.
WITH v AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM customer_requests) WHERE rn = 1) WHERE method IN ('POST', 'PUT', 'DELETE')
      AND (method = 'POST' OR id IS NOT NULL)
      AND (method = 'DELETE' OR (name IS NOT NULL AND country_of_birth IS NOT NULL
                                 AND country_of_residence IS NOT NULL AND segment IS NOT NULL))
      AND (method = 'DELETE' OR coalesce(length(name) <= 100, true)) AND (method = 'DELETE' OR coalesce(length(country_of_birth) <= 50, true))
      AND (method = 'DELETE' OR coalesce(length(country_of_residence) <= 50, true)) AND (method = 'DELETE' OR coalesce(length(segment) <= 50, true)))
SELECT id, name, country_of_birth, country_of_residence, segment FROM customers
WHERE id NOT IN (SELECT id FROM v WHERE method = 'DELETE')
