WITH {{cleaned}}
SELECT numero_certificado, row_id, hospital_id, ingest_date,
       min(ingest_date) OVER (PARTITION BY numero_certificado) AS first_ingest_date,
       count(*) OVER (PARTITION BY numero_certificado) AS versions,
       {{register_columns}}
FROM cleaned
WHERE numero_certificado IS NOT NULL AND {{in_range}}
QUALIFY {{is_last_version}}
