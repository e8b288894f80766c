WITH {{cleaned}},
daily AS (
    SELECT department, {{birth_date}} AS birth_date, count(DISTINCT numero_certificado) AS births
    FROM cleaned LEFT JOIN hospitals USING (hospital_id) LEFT JOIN municipalities USING (municipality_id)
    WHERE {{in_range}} AND numero_certificado IS NOT NULL AND birth_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(births) OVER (PARTITION BY department ORDER BY birth_date RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT
           AS births_7_days
FROM daily
