-- Invalid requests with all their columns and the rules they break.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM customer_requests) WHERE rn = 1),
checked AS (
    SELECT *, list_filter([
        CASE WHEN method IS NULL OR method NOT IN ('POST', 'PUT', 'DELETE') THEN 'bad_method' END,
        CASE WHEN method IN ('PUT', 'DELETE') AND id IS NULL THEN 'missing_id' END,
        CASE WHEN method IN ('POST', 'PUT') AND name IS NULL THEN 'missing_name' END,
        CASE WHEN method IN ('POST', 'PUT') AND country_of_birth IS NULL THEN 'missing_country_of_birth' END,
        CASE WHEN method IN ('POST', 'PUT') AND country_of_residence IS NULL THEN 'missing_country_of_residence' END,
        CASE WHEN method IN ('POST', 'PUT') AND segment IS NULL THEN 'missing_segment' END,
        CASE WHEN method IN ('POST', 'PUT') AND length(name) > 100 THEN 'too_long_name' END,
        CASE WHEN method IN ('POST', 'PUT') AND length(country_of_birth) > 50 THEN 'too_long_country_of_birth' END,
        CASE WHEN method IN ('POST', 'PUT') AND length(country_of_residence) > 50 THEN 'too_long_country_of_residence' END,
        CASE WHEN method IN ('POST', 'PUT') AND length(segment) > 50 THEN 'too_long_segment' END], lambda x: x IS NOT NULL) AS errors
    FROM r
)
SELECT * FROM checked WHERE len(errors) > 0
