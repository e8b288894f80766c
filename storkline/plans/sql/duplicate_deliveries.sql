SELECT source_path, sha256(content) AS sha256, octet_length(content) AS size_bytes,
       count(*) OVER (PARTITION BY content) AS copies,
       first(source_path) OVER (PARTITION BY content ORDER BY modified_at, source_path) AS original_path
FROM workbooks
QUALIFY copies > 1
