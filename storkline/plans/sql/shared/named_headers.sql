named_headers AS (
    SELECT *, CASE WHEN coalesce(header, '') = '' THEN 'unnamed_' || column_no ELSE {{name header}} END AS column_name
    FROM (
        SELECT extract_id, (generate_subscripts(headers, 1) - 1)::INTEGER AS column_no, unnest(headers) AS header
        FROM extracts
    )
)
