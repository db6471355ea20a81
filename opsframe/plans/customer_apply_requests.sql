-- The table after replaying all valid requests in seq order: a row lives from its
-- insert until the first later delete, and takes the fields of its last later update.
WITH v AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM customer_requests) WHERE rn = 1) WHERE method IN ('POST', 'PUT', 'DELETE')
      AND (method = 'POST' OR id IS NOT NULL)
      AND (method = 'DELETE' OR (name IS NOT NULL AND country_of_birth IS NOT NULL
                                 AND country_of_residence IS NOT NULL AND segment IS NOT NULL))
      AND (method = 'DELETE' OR coalesce(length(name) <= 100, true)) AND (method = 'DELETE' OR coalesce(length(country_of_birth) <= 50, true))
      AND (method = 'DELETE' OR coalesce(length(country_of_residence) <= 50, true)) AND (method = 'DELETE' OR coalesce(length(segment) <= 50, true))),
posts AS (
    SELECT (SELECT max(id) FROM customers) + row_number() OVER (ORDER BY seq) AS id, seq AS ins_seq,
           name, country_of_birth, country_of_residence, segment
    FROM v WHERE method = 'POST'
),
born AS (
    SELECT id, CAST(0 AS BIGINT) AS ins_seq, name, country_of_birth, country_of_residence, segment FROM customers
    UNION ALL SELECT * FROM posts
),
first_delete AS (
    SELECT b.id, min(d.seq) AS del_seq FROM born b JOIN v d
    ON d.method = 'DELETE' AND d.id = b.id AND d.seq > b.ins_seq GROUP BY b.id
),
last_put AS (
    SELECT b.id, arg_max({'n': p.name, 'b': p.country_of_birth, 'r': p.country_of_residence,
                          's': p.segment}, p.seq) AS p
    FROM born b JOIN v p ON p.method = 'PUT' AND p.id = b.id AND p.seq > b.ins_seq GROUP BY b.id
),
final AS (
    SELECT b.id,
           CASE WHEN u.id IS NULL THEN b.name ELSE u.p.n END AS name,
           CASE WHEN u.id IS NULL THEN b.country_of_birth ELSE u.p.b END AS country_of_birth,
           CASE WHEN u.id IS NULL THEN b.country_of_residence ELSE u.p.r END AS country_of_residence,
           CASE WHEN u.id IS NULL THEN b.segment ELSE u.p.s END AS segment
    FROM born b LEFT JOIN first_delete d ON d.id = b.id LEFT JOIN last_put u ON u.id = b.id
    WHERE d.id IS NULL
)
SELECT CAST(id AS BIGINT) AS id, name, country_of_birth, country_of_residence, segment FROM final
