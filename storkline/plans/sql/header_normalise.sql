WITH {{named_headers}}
SELECT *, starts_with(column_name, 'unnamed') AS is_placeholder,
       NOT is_placeholder AND count(*) OVER (PARTITION BY extract_id, column_name) > 1 AS collides
FROM named_headers
