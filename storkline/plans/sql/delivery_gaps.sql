WITH calendar AS (SELECT list_sort(list(DISTINCT ingest_date)) AS dates FROM extracts),
missed AS (
    SELECT hospital_id, unnest((FROM calendar)) AS ingest_date FROM hospitals
    EXCEPT
    SELECT hospital_id, ingest_date FROM extracts
),
runs AS (
    SELECT *, list_position((FROM calendar), ingest_date)
              - row_number() OVER (PARTITION BY hospital_id ORDER BY ingest_date) AS run
    FROM missed
)
SELECT hospital_id, min(ingest_date) AS first_missed, max(ingest_date) AS last_missed, count(*) AS dates_missed,
       max(ingest_date) = (SELECT max(ingest_date) FROM extracts) AS ongoing
FROM runs
GROUP BY hospital_id, run
