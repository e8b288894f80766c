WITH {{requests}},
{{entries}},
latest AS (
    SELECT * FROM usable_requests
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, ingest_date, file_name ORDER BY requested_at DESC, request_id DESC
    ) = 1
)
SELECT l.dataset_id, ingest_date, file_name, source_path, octet_length(content) AS source_bytes,
       e.size_bytes AS landed_bytes, l.modified_at AS source_modified_at, e.modified_at AS landed_modified_at
FROM entries e
JOIN folders USING (dataset_id, layer, folder)
JOIN latest l ON l.dataset_id = e.dataset_id AND e.folder = 'ingest_date=' || ingest_date AND entry_name = file_name
WHERE e.layer = 'raw' AND committed_at IS NOT NULL
  AND (source_bytes IS DISTINCT FROM landed_bytes OR source_modified_at <> landed_modified_at)
