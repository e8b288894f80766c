WITH classes AS (
    SELECT hospital_id, column_name,
           CASE WHEN cell IS NULL THEN 'already_null'
                WHEN cell IN {{null_tokens}} THEN 'null_token'
                WHEN {{trim cell}} = '' THEN 'blank'
                WHEN {{trim cell}} <> cell THEN 'trimmed'
                ELSE 'unchanged' END AS kind
    FROM birth_rows
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({{register_columns}}, tipo_parto, observaciones))
)
SELECT hospital_id, column_name,
       count(*) FILTER (kind = 'already_null') AS already_null,
       count(*) FILTER (kind = 'null_token') AS null_token,
       count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'trimmed') AS trimmed,
       count(*) FILTER (kind = 'unchanged') AS unchanged,
       (trimmed + unchanged) / count(*) AS filled_share
FROM classes
GROUP BY hospital_id, column_name
