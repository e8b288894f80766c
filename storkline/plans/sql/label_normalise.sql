WITH {{cleaned}}
SELECT row_id,
       {{label c.sexo}} AS sexo,
       {{label c.municipio_residencia}} AS municipio_residencia,
       {{label c.nivel_educativo_madre}} AS nivel_educativo_madre,
       {{label c.nivel_educativo_padre}} AS nivel_educativo_padre,
       {{label c.profesion_certificador}} AS profesion_certificador,
       {{label c.tipo_parto}} AS tipo_parto,
       {{label c.observaciones}} AS observaciones
FROM cleaned c
