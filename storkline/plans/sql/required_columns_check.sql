WITH {{named_headers}},
present AS (
    SELECT extract_id, list(coalesce(column_name, '')) AS found
    FROM extracts LEFT JOIN named_headers USING (extract_id)
    GROUP BY ALL
)
SELECT extract_id,
       list_filter({{required_names}}, lambda wanted: NOT list_contains(found, wanted)) AS missing_required,
       list_filter({{optional_names}}, lambda wanted: NOT list_contains(found, wanted)) AS missing_optional,
       list_has_all(found, {{required_names}}) AS passed
FROM present
