WITH {{requests}},
landings AS (
    SELECT r.dataset_id, ingest_date, file_name,
           coalesce(bool_or(entry_name = '_SUCCESS'), false) AS had_marker,
           coalesce(bool_or(entry_name = file_name), false) AS had_file
    FROM requests r
    LEFT JOIN zone_entries e
           ON e.dataset_id = r.dataset_id AND layer = 'raw' AND folder = 'ingest_date=' || ingest_date
    WHERE ingest_date IS NOT NULL
    GROUP BY ALL
)
SELECT dataset_id, ingest_date, file_name, had_marker, had_file,
       CASE WHEN had_marker AND had_file THEN 'skipped'
            WHEN f.source_path IS NULL THEN 'missing_source'
            ELSE 'landed' END AS action,
       CASE WHEN action = 'landed' THEN f.source_path END AS source_path,
       CASE WHEN action = 'landed' THEN sha256(f.content) END AS sha256
FROM landings LEFT JOIN first_requests f USING (dataset_id, ingest_date, file_name)
