cleaned AS (
    SELECT row_id, extract_id, hospital_id, ingest_date, received_at, numero_certificado, id_madre,
           {{integer r.ano}} AS ano,
           {{integer r.periodo_de_reporte}} AS periodo_de_reporte,
           {{text r.sexo}} AS sexo,
           {{text r.fecha_nacimiento}} AS fecha_nacimiento,
           {{integer r.edad_madre}} AS edad_madre,
           {{text r.municipio_residencia}} AS municipio_residencia,
           {{integer r.edad_padre}} AS edad_padre,
           {{text r.nivel_educativo_madre}} AS nivel_educativo_madre,
           {{text r.nivel_educativo_padre}} AS nivel_educativo_padre,
           {{text r.profesion_certificador}} AS profesion_certificador,
           {{text r.tipo_parto}} AS tipo_parto,
           {{measure r.peso_gramos}} AS peso_gramos,
           {{measure r.talla_cm}} AS talla_cm,
           {{measure r.semanas_gestacion}} AS semanas_gestacion,
           {{measure r.consultas_prenatales}} AS consultas_prenatales,
           {{text r.observaciones}} AS observaciones
    FROM birth_rows r
)
