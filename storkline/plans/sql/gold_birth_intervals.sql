WITH {{current_births}}
SELECT id_madre, birth_date, count(*) AS babies, (row_number() OVER deliveries)::INTEGER AS delivery_no,
       (birth_date - lag(birth_date) OVER deliveries)::INTEGER AS days_since_previous
FROM current_births
WHERE id_madre IS NOT NULL AND birth_date IS NOT NULL
GROUP BY id_madre, birth_date
WINDOW deliveries AS (PARTITION BY id_madre ORDER BY birth_date)
