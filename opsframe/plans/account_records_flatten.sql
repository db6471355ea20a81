-- Every record of every usable account page (status 200, valid JSON with a records array).
WITH usable AS (
    SELECT page_id, extract_id, page_no, fetched_at, body
    FROM account_pages
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.records') = 'ARRAY'
), positions AS (
    SELECT *, unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS rec_pos
    FROM usable
)
SELECT page_id, extract_id, page_no, CAST(rec_pos AS INTEGER) AS rec_pos,
       json_extract_string(body, '$.records[' || rec_pos || '].Id') AS "Id",
       json_extract_string(body, '$.records[' || rec_pos || '].Name') AS "Name"
FROM positions
