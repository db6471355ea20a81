-- The keyed table created from the snapshot.
SELECT id, name, country_of_birth, country_of_residence, segment FROM customers
