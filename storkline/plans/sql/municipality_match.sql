WITH typed AS (SELECT row_id, {{label {{text municipio_residencia}}}} AS place_label FROM birth_rows),
official AS (SELECT municipality_id, {{label {{text municipality_name}}}} AS name_label FROM municipalities),
nearest AS (
    SELECT place_label, levenshtein(place_label, name_label)::INTEGER AS distance,
           count(*)::INTEGER AS found, min(municipality_id) AS found_id
    FROM (SELECT DISTINCT place_label FROM typed) JOIN official ON levenshtein(place_label, name_label) <= 2
    GROUP BY place_label, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY place_label)
)
SELECT row_id, place_label,
       CASE WHEN place_label IS NULL THEN 'missing'
            WHEN found IS NULL THEN 'unmatched'
            WHEN found > 1 THEN 'ambiguous'
            ELSE if(distance = 0, 'exact', 'near') END AS status,
       CASE WHEN found = 1 THEN found_id END AS municipality_id, distance, coalesce(found, 0) AS candidates
FROM typed LEFT JOIN nearest USING (place_label)
