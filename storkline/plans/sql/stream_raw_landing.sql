-- Holds when all requests arrive together; otherwise the first usable request to arrive names the source.
WITH {{requests}}
SELECT dataset_id, ingest_date, file_name, count(*) AS requests, min(u.requested_at) AS first_requested_at,
       f.source_path, sha256(f.content) AS sha256
FROM usable_requests u JOIN first_requests f USING (dataset_id, ingest_date, file_name)
GROUP BY ALL
