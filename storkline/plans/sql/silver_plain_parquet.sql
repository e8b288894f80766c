WITH {{cleaned}},
timed AS (SELECT *, received_at < ingest_date + INTERVAL 12 HOUR AS early, {{in_range}} AS passes FROM cleaned)
SELECT row_id, ingest_date, numero_certificado, {{register_columns}}, peso_gramos
FROM timed
QUALIFY bool_and(passes) OVER (PARTITION BY ingest_date)
     OR (early AND bool_and(passes) OVER (PARTITION BY ingest_date, early))
