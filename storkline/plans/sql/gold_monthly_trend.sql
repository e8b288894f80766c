WITH {{current_births}},
counts AS (
    SELECT hospital_id, date_trunc('month', birth_date)::DATE AS month_start, count(*) AS born
    FROM current_births
    WHERE birth_date IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT hospital_id, month_start, coalesce(born, 0) AS births
    FROM (SELECT hospital_id,
                 unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
          FROM counts
          GROUP BY hospital_id)
    LEFT JOIN counts USING (hospital_id, month_start)
)
SELECT *,
       sum(births) OVER (PARTITION BY hospital_id, year(month_start) ORDER BY month_start)::BIGINT AS year_to_date,
       CASE WHEN count(*) OVER twelve = 12 THEN sum(births) OVER twelve END::BIGINT AS trailing_12,
       births / nullif(lag(births, 12) OVER (PARTITION BY hospital_id ORDER BY month_start), 0) AS year_on_year
FROM series
WINDOW twelve AS (PARTITION BY hospital_id ORDER BY month_start ROWS 11 PRECEDING)
