WITH {{cleaned}},
delays AS (
    SELECT hospital_id, (ingest_date - {{birth_date}})::INTEGER AS delay
    FROM cleaned
    WHERE numero_certificado IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numero_certificado ORDER BY ingest_date, row_id) = 1
)
SELECT hospital_id, count(*) AS births,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days,
       max(delay) AS max_days, count(*) FILTER (delay > 45) AS late_births
FROM delays
WHERE delay >= 0
GROUP BY hospital_id
