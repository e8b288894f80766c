WITH {{cleaned}},
resent AS (
    SELECT extract_id, lag(extract_id) OVER versions AS previous_extract_id,
           ({{register_columns}}) IS NOT DISTINCT FROM lag(({{register_columns}})) OVER versions AS unchanged
    FROM cleaned
    WHERE numero_certificado IS NOT NULL
    WINDOW versions AS (PARTITION BY numero_certificado ORDER BY ingest_date, row_id)
    QUALIFY previous_extract_id IS NOT NULL
)
SELECT extract_id, previous_extract_id,
       count(*) FILTER (unchanged) AS repeated_rows, count(*) FILTER (NOT unchanged) AS corrected_rows
FROM resent
GROUP BY extract_id, previous_extract_id
