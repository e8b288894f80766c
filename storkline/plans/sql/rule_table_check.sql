WITH {{cleaned}},
{{numeric_cells}},
counts AS (
    SELECT ingest_date, rule_id, count(number) AS checked,
           count(*) FILTER (CASE WHEN kind = 'integral' THEN number <> floor(number)
                                 ELSE (number < low AND NOT isnan(low)) OR (number > high AND NOT isnan(high)) END)
               AS violations
    FROM numeric_cells JOIN quality_rules USING (column_name)
    WHERE kind IN ('range', 'integral')
    GROUP BY ALL
),
present AS (SELECT column_name FROM (DESCRIBE birth_rows) WHERE NOT starts_with(column_name, 'unnamed'))
SELECT ingest_date, rule_id,
       CASE WHEN kind = 'required' THEN if(column_name IN (FROM present), 'passed', 'failed')
            WHEN violations IS NULL THEN 'skipped'
            ELSE if(violations = 0, 'passed', 'failed') END AS status,
       checked, violations
FROM (SELECT *, unnest((SELECT list(DISTINCT ingest_date) FROM birth_rows)) AS ingest_date FROM quality_rules)
LEFT JOIN counts USING (ingest_date, rule_id)
