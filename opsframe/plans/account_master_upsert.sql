-- One row per account Id: latest Name, first and last sighting, sightings.
WITH usable AS (
    SELECT page_id, fetched_at, body
    FROM account_pages
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.records') = 'ARRAY'
), recs AS (
    SELECT page_id, fetched_at,
           json_extract_string(body, '$.records[' || rec_pos || '].Id') AS id,
           json_extract_string(body, '$.records[' || rec_pos || '].Name') AS name, rec_pos
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS rec_pos
          FROM usable)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, rec_pos) AS rn,
           min(fetched_at) OVER (PARTITION BY id) AS first_seen,
           max(fetched_at) OVER (PARTITION BY id) AS last_seen,
           count(*) OVER (PARTITION BY id) AS times_seen
    FROM recs WHERE id IS NOT NULL
)
SELECT id AS "Id", name AS "Name", first_seen, last_seen, CAST(times_seen AS BIGINT) AS times_seen
FROM ranked WHERE rn = 1
