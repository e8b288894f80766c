SELECT extract_id, declared_rows, count(row_id) AS loaded_rows,
       CASE WHEN declared_rows >= 0 THEN loaded_rows - declared_rows END AS difference,
       CASE WHEN count(e.hospital_id) = 0 THEN 'unknown_extract'
            WHEN difference IS NULL THEN 'undeclared'
            WHEN difference < 0 THEN 'short'
            WHEN difference > 0 THEN 'excess'
            ELSE 'balanced' END AS status
FROM extracts e FULL JOIN birth_rows USING (extract_id)
GROUP BY extract_id, declared_rows
