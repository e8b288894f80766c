WITH {{cleaned}}
SELECT * FROM cleaned QUALIFY bool_and({{in_range}}) OVER (PARTITION BY ingest_date)
