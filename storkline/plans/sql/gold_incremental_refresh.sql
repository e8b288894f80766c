-- Counts everything afresh as of each date, and takes the differences.
WITH {{cleaned}},
dates AS (SELECT DISTINCT ingest_date AS as_of FROM birth_rows),
standing AS (
    SELECT as_of, ano, periodo_de_reporte
    FROM cleaned JOIN dates ON ingest_date <= as_of
    WHERE {{in_range}}
    QUALIFY numero_certificado IS NULL
         OR row_number() OVER (PARTITION BY as_of, numero_certificado ORDER BY ingest_date DESC, row_id DESC) = 1
),
counts AS (
    SELECT as_of, ano, periodo_de_reporte, sum(weight)::BIGINT AS births
    FROM (SELECT *, 1 AS weight FROM standing
          UNION ALL
          SELECT unnest((SELECT list(as_of) FROM dates)), *, 0
          FROM (SELECT DISTINCT ano, periodo_de_reporte FROM standing))
    GROUP BY ALL
)
SELECT as_of AS ingest_date, ano, periodo_de_reporte,
       births - lag(births, 1, 0) OVER (PARTITION BY ano, periodo_de_reporte ORDER BY as_of) AS births_change, births
FROM counts
QUALIFY births_change <> 0
