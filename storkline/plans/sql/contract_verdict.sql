WITH {{cleaned}}
SELECT count(*) AS row_count,
       count(edad_madre) AS edad_madre_checked,
       count(*) FILTER (edad_madre NOT BETWEEN 10 AND 60) AS edad_madre_violations,
       count(ano) AS ano_checked,
       count(*) FILTER (ano NOT BETWEEN 2000 AND 2035) AS ano_violations,
       count(*) FILTER (NOT {{in_range}}) AS bad_rows,
       CASE WHEN edad_madre_violations > 0 THEN 'edad_madre_range'
            WHEN ano_violations > 0 THEN 'ano_range'
            ELSE 'ok' END AS verdict
FROM cleaned
