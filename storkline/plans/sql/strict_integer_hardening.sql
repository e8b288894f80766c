WITH counted AS (
    SELECT *,
           sum(len(list_filter([semanas_gestacion, consultas_prenatales],
                               lambda x: NOT isnan(x) AND (x <> floor(x) OR try_cast(x AS BIGINT) IS NULL))))
               OVER (PARTITION BY extract_id)::BIGINT AS offending_cells
    FROM birth_rows
)
SELECT row_id, extract_id, offending_cells = 0 AS accepted, offending_cells,
       CASE WHEN accepted THEN try_cast(j.semanas_gestacion AS BIGINT) END AS semanas_gestacion,
       CASE WHEN accepted THEN try_cast(j.consultas_prenatales AS BIGINT) END AS consultas_prenatales
FROM counted j
