-- Tokens fetched per account: each fetch is the first call at or after the previous fetch plus the lifetime.
WITH RECURSIVE calls AS (
    SELECT r.account_id, r.sent_at, coalesce(a.token_ttl_s, 3600) AS token_ttl_s FROM (SELECT DISTINCT ON (response_id) * FROM model_responses) r LEFT JOIN service_accounts a USING (account_id)
), chain AS (
    SELECT account_id, min(sent_at) AS fetch_at, 1 AS tokens FROM calls GROUP BY account_id
    UNION ALL
    SELECT c.account_id, (SELECT min(x.sent_at) FROM calls x WHERE x.account_id = c.account_id
                          AND x.sent_at >= c.fetch_at + to_seconds(CAST(x.token_ttl_s AS BIGINT))) AS fetch_at,
           c.tokens + 1
    FROM chain c WHERE c.fetch_at IS NOT NULL
)
SELECT account_id, (SELECT count(*) FROM calls x WHERE x.account_id = ch.account_id) AS calls,
       CAST(max(tokens) AS BIGINT) AS tokens, max(fetch_at) AS last_fetch_at
FROM chain ch WHERE fetch_at IS NOT NULL GROUP BY account_id
