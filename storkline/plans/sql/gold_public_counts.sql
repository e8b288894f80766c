WITH {{located_births}},
cells AS (
    SELECT municipality_id, ano, count(*) AS n,
           CASE WHEN edad_madre IS NULL THEN 'unknown'
                WHEN edad_madre < 20 THEN 'teenage'
                WHEN edad_madre < 35 THEN 'middle'
                ELSE 'older' END AS age_group
    FROM located_births
    GROUP BY ALL
)
SELECT municipality_id, ano, age_group,
       CASE WHEN n >= 5 THEN n END AS births,
       CASE WHEN min(n) OVER years >= 5 THEN (sum(n) OVER years)::BIGINT END AS year_births
FROM cells
WINDOW years AS (PARTITION BY municipality_id, ano)
