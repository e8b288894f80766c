WITH {{current_births}},
pairs AS (
    SELECT {{label nivel_educativo_madre}} AS mother_level, {{label nivel_educativo_padre}} AS father_level,
           count(*) AS births
    FROM current_births
    GROUP BY ALL
)
SELECT *, births / sum(births) OVER (PARTITION BY mother_level) AS share_of_mother_level,
       sum(births) OVER (PARTITION BY mother_level) * sum(births) OVER (PARTITION BY father_level)
           / sum(births) OVER () AS expected_births
FROM pairs
