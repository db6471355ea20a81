-- Images with zero-byte content.
SELECT image_id, group_id, path FROM (SELECT DISTINCT ON (image_id) * FROM images) WHERE octet_length(content) = 0
