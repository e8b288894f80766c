{{current_births}},
places AS (
    SELECT *, {{label {{text municipality_name}}}} AS place_label
    FROM municipalities
    QUALIFY count(*) OVER (PARTITION BY place_label) = 1
),
located_births AS (
    SELECT * FROM current_births LEFT JOIN places ON place_label = {{label municipio_residencia}}
)
