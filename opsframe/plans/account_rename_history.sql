-- Each change of an account's Name between consecutive sightings.
WITH usable AS (
    SELECT page_id, fetched_at, body
    FROM account_pages
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.records') = 'ARRAY'
), recs AS (
    SELECT page_id, fetched_at, rec_pos,
           json_extract_string(body, '$.records[' || rec_pos || '].Id') AS id,
           json_extract_string(body, '$.records[' || rec_pos || '].Name') AS name
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS rec_pos
          FROM usable)
), seq AS (
    SELECT *, lag(name) OVER (PARTITION BY id ORDER BY fetched_at, page_id, rec_pos) AS old_name
    FROM recs WHERE id IS NOT NULL AND name IS NOT NULL
)
SELECT id AS "Id", page_id, old_name, name AS new_name, fetched_at AS changed_at
FROM seq WHERE old_name IS NOT NULL AND old_name <> name
