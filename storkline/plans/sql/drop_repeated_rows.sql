WITH {{cleaned}}
SELECT first(row_id ORDER BY ingest_date, row_id) AS row_id, min(ingest_date) AS ingest_date, numero_certificado,
       count(*) AS copies, max(ingest_date) AS last_ingest_date
FROM cleaned
GROUP BY hospital_id, numero_certificado, id_madre, {{register_columns}}, tipo_parto, observaciones,
         peso_gramos, talla_cm, semanas_gestacion, consultas_prenatales
