SELECT ingest_date, extract_id, count(*) AS row_count FROM birth_rows GROUP BY ALL
