WITH {{current_births}}
SELECT hospital_id, ano, hospital_name, count(*) AS births,
       avg((peso_gramos < 2500)::INTEGER) FILTER (peso_gramos BETWEEN 300 AND 7000) AS low_weight_share,
       avg((semanas_gestacion < 37)::INTEGER) FILTER (semanas_gestacion BETWEEN 20 AND 45) AS preterm_share,
       avg(({{label tipo_parto}} = 'cesarea')::INTEGER) AS caesarean_share,
       avg(({{label profesion_certificador}} = 'medico')::INTEGER) AS physician_share,
       100 * count(*) FILTER ({{label sexo}} = 'masculino')
           / nullif(count(*) FILTER ({{label sexo}} = 'femenino'), 0) AS boys_per_100_girls
FROM current_births LEFT JOIN hospitals USING (hospital_id)
GROUP BY hospital_id, ano, hospital_name
