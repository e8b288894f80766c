SELECT column_name, token, count(*) FILTER (cell = token) AS nulled, count(*) FILTER (cell <> token) AS kept_as_text
FROM (
    SELECT column_name, cell, {{trim cell}} AS token
    FROM birth_rows UNPIVOT (cell FOR column_name IN ({{register_columns}}, tipo_parto, observaciones))
)
WHERE token IN {{null_tokens}} AND token <> ''
GROUP BY column_name, token
