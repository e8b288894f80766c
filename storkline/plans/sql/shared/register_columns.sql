ano, periodo_de_reporte, sexo, fecha_nacimiento, edad_madre, municipio_residencia, edad_padre,
nivel_educativo_madre, nivel_educativo_padre, profesion_certificador
