WITH {{cleaned}}
SELECT row_id, ingest_date,
       CASE WHEN {{in_range}} THEN 'silver' ELSE 'quarantine' END AS destination,
       list_filter([CASE WHEN edad_madre NOT BETWEEN 10 AND 60 THEN 'edad_madre_range' END,
                    CASE WHEN ano NOT BETWEEN 2000 AND 2035 THEN 'ano_range' END],
                   lambda reason: reason IS NOT NULL) AS broken_rules,
       {{register_columns}}
FROM cleaned
