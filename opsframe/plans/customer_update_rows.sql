-- The snapshot with each row's latest valid PUT applied.
WITH v AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM customer_requests) WHERE rn = 1) WHERE method IN ('POST', 'PUT', 'DELETE')
      AND (method = 'POST' OR id IS NOT NULL)
      AND (method = 'DELETE' OR (name IS NOT NULL AND country_of_birth IS NOT NULL
                                 AND country_of_residence IS NOT NULL AND segment IS NOT NULL))
      AND (method = 'DELETE' OR coalesce(length(name) <= 100, true)) AND (method = 'DELETE' OR coalesce(length(country_of_birth) <= 50, true))
      AND (method = 'DELETE' OR coalesce(length(country_of_residence) <= 50, true)) AND (method = 'DELETE' OR coalesce(length(segment) <= 50, true))),
last_put AS (
    SELECT id, arg_max({'n': name, 'b': country_of_birth, 'r': country_of_residence, 's': segment}, seq) AS p
    FROM v WHERE method = 'PUT' GROUP BY id
)
SELECT c.id,
       CASE WHEN p.id IS NULL THEN c.name ELSE p.p.n END AS name,
       CASE WHEN p.id IS NULL THEN c.country_of_birth ELSE p.p.b END AS country_of_birth,
       CASE WHEN p.id IS NULL THEN c.country_of_residence ELSE p.p.r END AS country_of_residence,
       CASE WHEN p.id IS NULL THEN c.segment ELSE p.p.s END AS segment
FROM customers c LEFT JOIN last_put p ON p.id = c.id
