WITH {{located_births}}
SELECT ano, b.department AS residence_department, m.department AS hospital_department, count(*) AS births,
       count(*) / sum(count(*)) OVER (PARTITION BY ano, b.department) AS share_of_residents
FROM located_births b
LEFT JOIN hospitals h USING (hospital_id)
LEFT JOIN municipalities m ON m.municipality_id = h.municipality_id
GROUP BY ano, b.department, m.department
