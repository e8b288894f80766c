WITH {{cleaned}},
texts AS (
    SELECT * REPLACE (ano::VARCHAR AS ano, periodo_de_reporte::VARCHAR AS periodo_de_reporte,
                      edad_madre::VARCHAR AS edad_madre, edad_padre::VARCHAR AS edad_padre)
    FROM cleaned
    WHERE numero_certificado IS NOT NULL
)
SELECT row_id, column_name, numero_certificado, ingest_date, lag(row_id) OVER versions AS previous_row_id,
       lag(new_value) OVER versions AS old_value, new_value
FROM texts UNPIVOT INCLUDE NULLS (new_value FOR column_name IN ({{register_columns}}))
WINDOW versions AS (PARTITION BY numero_certificado, column_name ORDER BY ingest_date, row_id)
QUALIFY previous_row_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
