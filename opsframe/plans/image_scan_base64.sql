-- Distinct images with byte size and one-line base64 text.
SELECT image_id, group_id, pos, path, CAST(octet_length(content) AS BIGINT) AS size_bytes,
       to_base64(content) AS content_b64
FROM (SELECT DISTINCT ON (image_id) * FROM images)
