WITH {{cleaned}}
SELECT row_id, {{birth_date}} AS birth_date,
       CASE WHEN fecha_nacimiento IS NULL THEN 'missing'
            WHEN birth_date IS NULL THEN 'unparsable'
            WHEN birth_date > ingest_date THEN 'future'
            ELSE 'ok' END AS status,
       ano = year(birth_date) AS year_agrees, periodo_de_reporte = month(birth_date) AS period_agrees
FROM cleaned
