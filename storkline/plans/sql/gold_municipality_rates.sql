WITH {{located_births}},
counts AS (SELECT municipality_id, ano, count(*) AS born FROM located_births WHERE ano IS NOT NULL GROUP BY ALL)
SELECT municipality_id, ano, municipality_name, department, coalesce(born, 0) AS births,
       CASE WHEN population > 0 THEN 1000 * births / population END AS births_per_1000
FROM (SELECT *, unnest((SELECT list(DISTINCT ano) FROM counts)) AS ano FROM municipalities)
LEFT JOIN counts USING (municipality_id, ano)
UNION ALL
SELECT NULL, ano, NULL, NULL, born, NULL FROM counts WHERE municipality_id IS NULL
