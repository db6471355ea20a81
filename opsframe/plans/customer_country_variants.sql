-- Countries stored under more than one spelling once blanks, tabs and case are ignored.
WITH v AS (
    SELECT country_of_birth AS value FROM customers WHERE country_of_birth IS NOT NULL
    UNION ALL
    SELECT country_of_residence FROM customers WHERE country_of_residence IS NOT NULL
), k AS (
    SELECT upper(regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g')) AS country_key, value FROM v
)
SELECT country_key, list_sort(list(DISTINCT value)) AS spellings, count(*) AS "values"
FROM k GROUP BY country_key HAVING count(DISTINCT value) > 1
