WITH {{located_births}}
SELECT department, ano, if(edad_madre >= 50, 50, edad_madre // 5 * 5)::INTEGER AS age_from, count(*) AS births,
       count(*) / sum(count(*)) OVER (PARTITION BY department, ano) AS share
FROM located_births
GROUP BY department, ano, age_from
