-- First 100 accounts by Id with the Name of their latest sighting.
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
    SELECT id, name, row_number() OVER (PARTITION BY id
                                        ORDER BY fetched_at DESC, page_id DESC, rec_pos) AS rn
    FROM recs WHERE id IS NOT NULL
)
SELECT id AS "Id", name AS "Name" FROM ranked WHERE rn = 1 ORDER BY id LIMIT 100
