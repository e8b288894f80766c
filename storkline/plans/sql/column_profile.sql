WITH {{cleaned}},
{{numeric_cells}},
text_counts AS (
    SELECT column_name, cell, count(*) AS cells
    FROM cleaned UNPIVOT (cell FOR column_name IN (
        sexo, fecha_nacimiento, municipio_residencia, nivel_educativo_madre, nivel_educativo_padre,
        profesion_certificador, tipo_parto, observaciones))
    GROUP BY ALL
),
profiles AS (
    SELECT column_name, count(number) AS filled,
           greatest(count(DISTINCT number), count(DISTINCT whole_number)) AS distinct_count,
           min(number) AS min_number, max(number) AS max_number
    FROM numeric_cells
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, sum(cells)::BIGINT AS filled, count(*) AS distinct_count,
           max(length(cell))::INTEGER AS max_length,
           first(cell ORDER BY cells DESC, cell) AS top_value, max(cells) AS top_count
    FROM text_counts
    GROUP BY ALL
),
profiled AS (
    SELECT unnest({{required_names}} || {{optional_names}} || ['tipo_parto', 'observaciones', 'peso_gramos',
                  'talla_cm', 'semanas_gestacion', 'consultas_prenatales']) AS column_name,
           (SELECT count(*) FROM birth_rows) AS row_count
)
SELECT column_name, row_count, row_count - coalesce(filled, 0) AS null_count,
       coalesce(distinct_count, 0) AS distinct_count, min_number, max_number, max_length, top_value, top_count
FROM profiled LEFT JOIN profiles USING (column_name)
