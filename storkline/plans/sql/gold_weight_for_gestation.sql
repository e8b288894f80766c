WITH {{current_births}},
weighed AS (
    SELECT {{label b.sexo}} AS sexo, floor(semanas_gestacion)::INTEGER AS week, count(*) AS births,
           list_sort(list(floor(peso_gramos)::INTEGER)) AS grams
    FROM current_births b
    WHERE peso_gramos BETWEEN 300 AND 7000 AND semanas_gestacion BETWEEN 20 AND 45
    GROUP BY 1, 2
)
SELECT sexo, week, births, grams[(births + 9) // 10] AS p10_grams, grams[(births + 1) // 2] AS p50_grams,
       grams[(9 * births + 9) // 10] AS p90_grams
FROM weighed
