WITH {{located_births}},
records AS (
    SELECT municipality_id, department, ano, {{label b.sexo}} AS sexo, edad_madre // 5 * 5 AS age_from,
           {{label b.tipo_parto}} AS tipo_parto, peso_gramos, semanas_gestacion
    FROM located_births b
),
first_round AS (
    SELECT *, count(municipality_id) OVER (PARTITION BY ano, sexo, age_from, municipality_id) >= 5 AS by_municipality
    FROM records
),
second_round AS (
    SELECT *, count(department) OVER (PARTITION BY ano, sexo, age_from, department) >= 5 AS by_department
    FROM first_round WHERE NOT by_municipality
)
SELECT 'municipality' AS place_level, * EXCLUDE (by_municipality) FROM first_round WHERE by_municipality
UNION ALL
SELECT 'department', NULL, department, ano, sexo, age_from, tipo_parto, peso_gramos, semanas_gestacion
FROM second_round WHERE by_department
UNION ALL
SELECT 'none', NULL, NULL, ano, sexo, age_from, tipo_parto, peso_gramos, semanas_gestacion
FROM second_round WHERE NOT by_department
QUALIFY count(*) OVER (PARTITION BY ano, sexo, age_from) >= 5
