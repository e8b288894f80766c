WITH {{requests}}
SELECT dataset_id, ingest_date, file_name, request_id, source_path
FROM first_requests r
WHERE (
    SELECT bool_or(entry_name = '_SUCCESS') AND bool_or(entry_name = r.file_name)
    FROM zone_entries e
    WHERE e.dataset_id = r.dataset_id AND layer = 'raw' AND folder = 'ingest_date=' || r.ingest_date
) IS NOT TRUE
