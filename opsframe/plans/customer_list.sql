-- All customers as stored.
SELECT id, name, country_of_birth, country_of_residence, segment FROM customers
