SELECT e.extract_id, count(row_id) AS rows_in_time, max(r.received_at) AS last_row_at,
       CASE WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN rows_in_time >= declared_rows THEN 'complete'
            ELSE 'incomplete' END AS status
FROM extracts e
LEFT JOIN birth_rows r
       ON r.extract_id = e.extract_id AND r.received_at BETWEEN e.received_at AND e.received_at + INTERVAL 24 HOURS
GROUP BY e.extract_id, declared_rows
