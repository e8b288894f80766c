WITH {{requests}}
SELECT dataset_id, ingest_date, file_name, sha256(content) AS sha256, 'intact' AS state FROM first_requests
