WITH {{requests}}
SELECT r.request_id, r.dataset_id, r.ingest_date, r.file_name,
       CASE WHEN r.ingest_date IS NULL THEN 'invalid_date'
            WHEN f.request_id IS NULL THEN 'missing_source'
            WHEN f.request_id = r.request_id THEN 'landed'
            ELSE 'skipped' END AS status,
       octet_length(f.content) AS size_bytes, sha256(f.content) AS sha256
FROM requests r
LEFT JOIN first_requests f
       ON f.dataset_id = r.dataset_id AND f.ingest_date = r.ingest_date AND f.file_name = r.file_name
      AND (f.requested_at, f.request_id) <= (r.requested_at, r.request_id)
