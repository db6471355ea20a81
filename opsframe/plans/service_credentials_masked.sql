-- Service accounts with credentials replaced by one '*' per character.
SELECT account_id, service, api_url,
       CASE WHEN length(username) > 0 THEN repeat('*', length(username)) ELSE '<not found>' END AS username_masked,
       CASE WHEN length(password) > 0 THEN repeat('*', length(password)) ELSE '<not found>' END AS password_masked
FROM service_accounts
