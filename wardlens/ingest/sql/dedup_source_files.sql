SELECT *,
       count(*) OVER content AS copies,
       min(file_path) OVER content AS kept_path,
       file_path = min(file_path) OVER content AS is_kept
FROM (
    SELECT file_path, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS content_sha256
    FROM workbooks
    WHERE ends_with(file_path, '.xlsx')
)
WINDOW content AS (PARTITION BY content_sha256)
