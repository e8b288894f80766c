WITH labels AS (
    SELECT column_name, ingest_date, dense_rank() OVER (ORDER BY ingest_date) AS date_no,
           {{label {{text cell}}}} AS category
    FROM birth_rows
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (sexo, nivel_educativo_madre, nivel_educativo_padre, profesion_certificador))
),
shares AS (
    SELECT column_name, ingest_date, date_no, category,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, date_no) AS portion,
           date_no = min(date_no) OVER (PARTITION BY column_name, category) AS is_new
    FROM labels
    GROUP BY column_name, ingest_date, date_no, category
),
shifts AS (
    SELECT column_name, date_no, category, abs(sum(portion)) AS shift
    FROM (SELECT column_name, date_no, category, portion FROM shares
          UNION ALL
          SELECT column_name, date_no + 1, category, -portion FROM shares)
    GROUP BY ALL
),
distances AS (SELECT column_name, date_no, sum(shift) / 2 AS distance FROM shifts WHERE date_no > 1 GROUP BY ALL)
SELECT column_name, ingest_date, count(category) AS label_count, count(category) FILTER (is_new) AS new_labels, distance
FROM shares LEFT JOIN distances USING (column_name, date_no)
GROUP BY ALL
