WITH {{named_headers}},
missing AS (
    SELECT extract_id, unnest({{required_names}}) AS missing_column FROM extracts
    EXCEPT
    SELECT extract_id, column_name FROM named_headers
)
SELECT m.extract_id, missing_column, column_no, header, levenshtein(column_name, missing_column)::INTEGER AS distance
FROM missing m
LEFT JOIN named_headers h
       ON h.extract_id = m.extract_id AND column_name <> '' AND NOT starts_with(column_name, 'unnamed')
      AND NOT list_contains({{required_names}} || {{optional_names}}, column_name)
      AND levenshtein(column_name, missing_column) <= 3
QUALIFY row_number() OVER (PARTITION BY m.extract_id, missing_column ORDER BY distance, column_no) = 1
