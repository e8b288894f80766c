WITH {{cleaned}}
SELECT ingest_date, count(*) AS published_rows, count(*) AS loaded_rows
FROM cleaned
GROUP BY ingest_date
HAVING bool_and({{in_range}})
