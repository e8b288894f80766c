WITH {{cleaned}},
names AS (
    SELECT list(column_name) AS column_names FROM (DESCRIBE birth_rows) WHERE column_name NOT LIKE 'unnamed%'
)
SELECT ingest_date, count(*) AS row_count,
       (SELECT len(column_names)::INTEGER FROM names) AS column_count,
       (SELECT column_names FROM names) AS column_names
FROM cleaned
GROUP BY ingest_date
HAVING bool_and({{in_range}})
