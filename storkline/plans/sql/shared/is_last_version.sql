(numero_certificado IS NULL
 OR row_number() OVER (PARTITION BY numero_certificado ORDER BY ingest_date DESC, row_id DESC) = 1)
