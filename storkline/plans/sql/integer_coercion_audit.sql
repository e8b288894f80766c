WITH texts AS (
    SELECT column_name, {{text cell}} AS cell_text, count(*) AS row_count, min(row_id) AS first_row_id
    FROM birth_rows UNPIVOT (cell FOR column_name IN (ano, periodo_de_reporte, edad_madre, edad_padre))
    GROUP BY ALL
)
SELECT column_name, cell_text,
       CASE WHEN NOT {{is_number cell_text}} THEN 'not_a_number'
            WHEN converted IS NULL THEN 'too_large'
            WHEN converted <> try_cast(cell_text AS DECIMAL(38, 18)) THEN 'truncated' END AS outcome,
       converted, row_count, first_row_id
FROM (SELECT *, {{integer cell_text}} AS converted FROM texts WHERE cell_text IS NOT NULL)
WHERE outcome IS NOT NULL
