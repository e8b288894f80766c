WITH {{cleaned}},
silver AS (SELECT * FROM cleaned QUALIFY bool_and({{in_range}}) OVER (PARTITION BY ingest_date)),
born AS (SELECT ano, periodo_de_reporte, {{label s.sexo}} AS sexo FROM silver s QUALIFY {{is_last_version}})
SELECT 'sex' AS grain, ano, periodo_de_reporte, sexo, count(*) AS births FROM born GROUP BY ano, periodo_de_reporte, sexo
UNION ALL
SELECT 'period', ano, periodo_de_reporte, NULL, count(*) FROM born GROUP BY ano, periodo_de_reporte
UNION ALL
SELECT 'year', ano, NULL, NULL, count(*) FROM born GROUP BY ano
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*) FROM born HAVING count(*) > 0
