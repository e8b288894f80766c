numeric_cells AS (
    SELECT ingest_date,
           unnest(['ano', 'periodo_de_reporte', 'edad_madre', 'edad_padre',
                   'peso_gramos', 'talla_cm', 'semanas_gestacion', 'consultas_prenatales']) AS column_name,
           unnest([ano, periodo_de_reporte, edad_madre, edad_padre,
                   peso_gramos, talla_cm, semanas_gestacion, consultas_prenatales]) AS number,
           unnest([ano, periodo_de_reporte, edad_madre, edad_padre]) AS whole_number
    FROM cleaned
)
