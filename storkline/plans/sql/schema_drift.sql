WITH {{named_headers}},
column_sets AS (
    SELECT extract_id, hospital_id, ingest_date, received_at,
           coalesce(list_sort(list(DISTINCT column_name) FILTER (NOT starts_with(column_name, 'unnamed'))), []) AS own
    FROM extracts LEFT JOIN named_headers USING (extract_id)
    GROUP BY ALL
),
pairs AS (
    SELECT *, lag(extract_id) OVER deliveries AS previous_extract_id, lag(own) OVER deliveries AS earlier
    FROM column_sets
    WINDOW deliveries AS (PARTITION BY hospital_id ORDER BY ingest_date, received_at, extract_id)
)
SELECT extract_id, hospital_id, ingest_date, previous_extract_id,
       list_filter(own, lambda item: NOT list_contains(earlier, item)) AS added,
       list_filter(earlier, lambda item: NOT list_contains(own, item)) AS removed
FROM pairs
WHERE own <> earlier
