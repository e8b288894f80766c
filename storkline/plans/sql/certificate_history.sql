WITH {{cleaned}},
daily AS (
    SELECT *, to_json(struct_pack({{register_columns}}))::VARCHAR AS cells
    FROM cleaned
    WHERE numero_certificado IS NOT NULL AND {{in_range}}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY numero_certificado, ingest_date)
),
openers AS (
    SELECT * FROM daily
    QUALIFY cells IS DISTINCT FROM lag(cells) OVER (PARTITION BY numero_certificado ORDER BY ingest_date)
)
SELECT numero_certificado, (row_number() OVER versions)::INTEGER AS version_no, row_id, ingest_date AS valid_from,
       lead(ingest_date) OVER versions AS valid_to, valid_to IS NULL AS is_current, {{register_columns}}
FROM openers
WINDOW versions AS (PARTITION BY numero_certificado ORDER BY ingest_date)
