WITH {{cleaned}}
SELECT hospital_id, date_trunc('hour', received_at) AS window_start, count(*) AS row_count,
       count(*) FILTER (edad_madre NOT BETWEEN 10 AND 60) AS edad_madre_violations,
       count(*) FILTER (ano NOT BETWEEN 2000 AND 2035) AS ano_violations,
       count(*) FILTER (ano IS NULL OR periodo_de_reporte IS NULL OR sexo IS NULL OR fecha_nacimiento IS NULL
                        OR edad_madre IS NULL OR municipio_residencia IS NULL OR edad_padre IS NULL) AS incomplete_rows,
       edad_madre_violations + ano_violations > 0 AS alert
FROM cleaned
GROUP BY hospital_id, window_start
