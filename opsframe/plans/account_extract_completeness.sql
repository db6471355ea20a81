-- Reported total of each extract against the distinct Ids received.
WITH pages AS (
    SELECT *, status = 200 AND json_valid(body)
              AND coalesce(json_type(body, '$.records') = 'ARRAY', false) AS usable
    FROM account_pages
), ids AS (
    SELECT extract_id, json_extract_string(body, '$.records[' || rec_pos || '].Id') AS id
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS rec_pos
          FROM pages WHERE usable)
), firsts AS (
    SELECT extract_id, arg_min(CAST(json_extract(body, '$.totalSize') AS BIGINT), page_id) AS total_size
    FROM pages WHERE usable GROUP BY extract_id
), agg AS (
    SELECT extract_id, count(DISTINCT page_no) AS pages_seen,
           count(DISTINCT CASE WHEN usable THEN page_no END) AS pages_usable
    FROM pages GROUP BY extract_id
), got AS (
    SELECT extract_id, count(DISTINCT id) AS ids_received FROM ids GROUP BY extract_id
)
SELECT a.extract_id, f.total_size, CAST(a.pages_seen AS BIGINT) AS pages_seen,
       CAST(a.pages_usable AS BIGINT) AS pages_usable,
       CAST(coalesce(g.ids_received, 0) AS BIGINT) AS ids_received,
       coalesce(f.total_size = coalesce(g.ids_received, 0), false) AS complete
FROM agg a LEFT JOIN firsts f USING (extract_id) LEFT JOIN got g USING (extract_id)
