WITH {{current_births}}
SELECT numero_certificado, row_id, hospital_id, ingest_date, {{register_columns}}
FROM current_births
WHERE numero_certificado IS NOT NULL
