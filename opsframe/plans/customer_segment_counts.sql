-- Customers per (country of residence, segment) as stored.
SELECT country_of_residence, segment, count(*) AS customers FROM customers GROUP BY ALL
