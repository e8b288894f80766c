requests AS (
    SELECT DISTINCT request_id, dataset_id, requested_at, source_path,
           CASE WHEN coalesce(typed, '') = '' THEN requested_at::DATE ELSE {{iso_date typed}} END AS ingest_date,
           string_split(source_path, '/')[-1] AS file_name
    FROM (SELECT *, {{trim ingest_date_text}} AS typed FROM run_requests)
),
usable_requests AS (
    SELECT * FROM requests JOIN workbooks USING (source_path) WHERE ingest_date IS NOT NULL
),
first_requests AS (
    SELECT * FROM usable_requests
    QUALIFY row_number() OVER (PARTITION BY dataset_id, ingest_date, file_name ORDER BY requested_at, request_id) = 1
)
